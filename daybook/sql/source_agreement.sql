-- CSV and API bars compared on every date either feed has.
WITH env AS (
  SELECT response_id, venue, pair, fetched_at, body,
    coalesce(json_array_length(body, '$.error'), 0) AS n_err,
    list_filter(coalesce(json_keys(body, '$.result'), []), lambda k: k <> 'last') AS ks
  FROM ohlc_responses
),
lists AS (
  SELECT response_id, venue, pair, fetched_at,
    CAST(json_extract(body, '$.result."' || ks[1] || '"') AS JSON[]) AS lst
  FROM env WHERE n_err = 0 AND len(ks) > 0
    AND json_type(json_extract(body, '$.result."' || ks[1] || '"')) = 'ARRAY'
),
cand AS (
  SELECT response_id, venue, pair, fetched_at, unnest(lst) AS c, generate_subscripts(lst, 1) AS pos FROM lists
),
num AS (
  SELECT response_id, venue, pair, fetched_at, pos,
    CASE WHEN regexp_full_match(trim(json_extract_string(c, '$[0]')), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
      THEN TRY_CAST(trim(json_extract_string(c, '$[0]')) AS DOUBLE) END AS ts,
    CASE WHEN regexp_full_match(trim(json_extract_string(c, '$[4]')), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
      THEN TRY_CAST(trim(json_extract_string(c, '$[4]')) AS DOUBLE) END AS close,
    CASE WHEN regexp_full_match(trim(json_extract_string(c, '$[6]')), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
      THEN TRY_CAST(trim(json_extract_string(c, '$[6]')) AS DOUBLE) END AS volume,
    CASE WHEN regexp_full_match(trim(json_extract_string(c, '$[7]')), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
      THEN TRY_CAST(trim(json_extract_string(c, '$[7]')) AS DOUBLE) END AS cnt
  FROM cand WHERE json_type(c) = 'ARRAY'
),
candles AS (
  SELECT venue, pair, response_id, fetched_at, pos,
    CAST(DATE '1970-01-01' + CAST(floor(trunc(ts) / 86400) AS INTEGER) AS DATE) AS date, close,
    CASE WHEN isfinite(volume) THEN volume END AS volume,
    CASE WHEN isfinite(cnt) THEN CAST(trunc(cnt) AS BIGINT) END AS trades
  FROM num WHERE isfinite(ts) AND isfinite(close)
),
api AS (
  SELECT venue, pair, date, close, volume, trades FROM candles
  WHERE date <= CAST(fetched_at - INTERVAL 2 HOUR AS DATE) - 1
  QUALIFY row_number() OVER (PARTITION BY venue, pair, date ORDER BY fetched_at DESC, response_id DESC, pos DESC) = 1
),
p AS (SELECT *, string_split(trim(line, E' \t\r\n\x0B\x0C'), ',') AS f FROM candle_lines),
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
)
SELECT coalesce(c.venue, a.venue) AS venue, coalesce(c.pair, a.pair) AS pair, coalesce(c.date, a.date) AS date,
  c.venue IS NOT NULL AS in_csv, a.venue IS NOT NULL AS in_json,
  (a.close - c.close) / nullif(c.close, 0) * 100 AS close_diff_pct,
  (a.volume - c.volume) / nullif(c.volume, 0) * 100 AS volume_diff_pct,
  CASE WHEN c.venue IS NOT NULL AND a.venue IS NOT NULL THEN a.trades IS NOT DISTINCT FROM c.trades END AS trades_equal
FROM csv c FULL JOIN api a ON a.venue = c.venue AND a.pair = c.pair AND a.date = c.date
