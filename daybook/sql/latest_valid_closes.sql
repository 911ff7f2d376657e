-- The newest 200 valued closes of every bar series.
SELECT venue, pair, CAST(rk AS INTEGER) AS recency, date, close FROM (
  SELECT *, row_number() OVER (PARTITION BY venue, pair ORDER BY date DESC) AS rk
  FROM (SELECT DISTINCT venue, pair, date, close FROM bar_days WHERE close IS NOT NULL)
) WHERE rk <= 200
