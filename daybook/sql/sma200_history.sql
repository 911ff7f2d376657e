-- For every valued bar, the mean of its close and the 199 previous closes.
WITH v AS (
  SELECT *, row_number() OVER (PARTITION BY venue, pair ORDER BY date) AS rn
  FROM (SELECT DISTINCT venue, pair, date, close FROM bar_days WHERE close IS NOT NULL)
),
g AS (
  SELECT a.venue, a.pair, a.date, a.close,
    CASE WHEN a.rn >= 200 THEN avg(b.close) END AS sma
  FROM v a JOIN v b ON a.venue = b.venue AND a.pair = b.pair AND b.rn BETWEEN a.rn - 199 AND a.rn
  GROUP BY a.venue, a.pair, a.date, a.close, a.rn
)
SELECT venue, pair, date, sma, (close - sma) / nullif(sma, 0) * 100 AS sma_pct FROM g
