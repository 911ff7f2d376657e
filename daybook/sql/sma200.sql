-- Mean of the newest 200 closes and the newest close's distance from it.
WITH v AS (
  SELECT *, row_number() OVER (PARTITION BY venue, pair ORDER BY date DESC) AS rk
  FROM (SELECT DISTINCT venue, pair, date, close FROM bar_days WHERE close IS NOT NULL)
),
g AS (
  SELECT venue, pair, max(date) AS as_of, arg_max(close, date) AS close,
    CASE WHEN count(*) >= 200 THEN avg(close) END AS sma
  FROM v WHERE rk <= 200 GROUP BY venue, pair
)
SELECT venue, pair, as_of, close, sma, (close - sma) / nullif(sma, 0) * 100 AS sma_pct FROM g
