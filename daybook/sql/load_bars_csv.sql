-- The bar table after backfilling CSV bars after each series' stored history, up to 2024-12-31.
WITH p AS (SELECT *, string_split(trim(line, E' \t\r\n\x0B\x0C'), ',') AS f FROM candle_lines),
n AS (
  SELECT venue, pair, landed_at, file_name, line_no, len(f) AS nf,
    CASE WHEN regexp_full_match(trim(f[1]), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(f[1]) AS DOUBLE) END AS ts,
    CASE WHEN regexp_full_match(trim(f[5]), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(f[5]) AS DOUBLE) END AS close,
    CASE WHEN regexp_full_match(trim(f[6]), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(f[6]) AS DOUBLE) END AS volume,
    CASE WHEN regexp_full_match(trim(f[7]), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(f[7]) AS DOUBLE) END AS trades
  FROM p
),
ok AS (
  SELECT venue, pair, landed_at, file_name, line_no,
    CAST(DATE '1970-01-01' + CAST(floor(trunc(ts) / 86400) AS INTEGER) AS DATE) AS date, close,
    CASE WHEN isfinite(volume) THEN volume END AS volume,
    CASE WHEN isfinite(trades) THEN CAST(trunc(trades) AS BIGINT) END AS trades
  FROM n WHERE nf >= 5 AND isfinite(ts) AND isfinite(close)
),
csv AS (
  SELECT venue, pair, date, close, volume, trades FROM ok
  QUALIFY row_number() OVER (PARTITION BY venue, pair, date ORDER BY landed_at DESC, file_name DESC, line_no DESC) = 1
),
stored AS (SELECT DISTINCT * FROM bar_days),
cur AS (SELECT venue, pair, max(date) AS cursor FROM stored GROUP BY venue, pair)
SELECT * FROM stored
UNION ALL
SELECT c.* FROM csv c LEFT JOIN cur USING (venue, pair)
WHERE c.date <= DATE '2024-12-31' AND (cur.cursor IS NULL OR c.date > cur.cursor)
