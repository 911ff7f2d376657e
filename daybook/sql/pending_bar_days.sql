-- Days each landed bar series still has to load, up to the last complete day 2024-12-31.
WITH s AS (SELECT venue, pair FROM candle_lines UNION SELECT venue, pair FROM ohlc_responses),
k AS (SELECT s.venue, s.pair, max(b.date) AS cursor FROM s LEFT JOIN bar_days b USING (venue, pair) GROUP BY s.venue, s.pair)
SELECT venue, pair, CAST(unnest(generate_series(coalesce(cursor + 1, DATE '2024-12-31'), DATE '2024-12-31', INTERVAL 1 DAY)) AS DATE) AS date
FROM k WHERE coalesce(cursor + 1, DATE '2024-12-31') <= DATE '2024-12-31'
