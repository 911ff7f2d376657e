-- Every accepted CSV line as a typed candle.
WITH p AS (
  SELECT *, string_split(trim(line, E' \t\r\n\x0B\x0C'), ',') AS f FROM candle_lines
),
n AS (
  SELECT line_id, venue, pair, len(f) AS nf,
    CASE WHEN regexp_full_match(trim(f[1]), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(f[1]) AS DOUBLE) END AS ts,
    CASE WHEN regexp_full_match(trim(f[5]), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(f[5]) AS DOUBLE) END AS close,
    CASE WHEN regexp_full_match(trim(f[6]), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(f[6]) AS DOUBLE) END AS volume,
    CASE WHEN regexp_full_match(trim(f[7]), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(f[7]) AS DOUBLE) END AS trades
  FROM p
)
SELECT line_id, venue, pair, CAST(trunc(ts) AS BIGINT) AS ts,
  CAST(DATE '1970-01-01' + CAST(floor(trunc(ts) / 86400) AS INTEGER) AS DATE) AS date,
  close, CASE WHEN isfinite(volume) THEN volume END AS volume,
  CASE WHEN isfinite(trades) THEN CAST(trunc(trades) AS BIGINT) END AS trades
FROM n WHERE nf >= 5 AND isfinite(ts) AND isfinite(close)
