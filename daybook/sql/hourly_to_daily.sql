-- Daily bars summed from the candles of hourly files; of repeated candles the last accepted line counts.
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
  SELECT venue, pair, landed_at, file_name, line_no, CAST(trunc(ts) AS BIGINT) AS ts, close,
    CASE WHEN isfinite(volume) THEN volume END AS volume,
    CASE WHEN isfinite(trades) THEN CAST(trunc(trades) AS BIGINT) END AS trades
  FROM n WHERE nf >= 5 AND isfinite(ts) AND isfinite(close)
),
steps AS (
  SELECT *, min(nullif(step, 0)) OVER (PARTITION BY venue, pair, file_name) AS closest
  FROM (SELECT *, ts - lag(ts) OVER (PARTITION BY venue, pair, file_name ORDER BY ts) AS step FROM ok)
),
candles AS (
  SELECT *, CAST(DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER) AS DATE) AS date FROM steps WHERE closest = 3600
  QUALIFY row_number() OVER (PARTITION BY venue, pair, ts ORDER BY landed_at DESC, file_name DESC, line_no DESC) = 1
)
SELECT venue, pair, date, arg_max(close, ts) AS close, sum(volume) AS volume, CAST(sum(trades) AS BIGINT) AS trades,
  count(*) AS hours, count(volume) AS volume_hours
FROM candles GROUP BY venue, pair, date
