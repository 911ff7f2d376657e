-- The bar table after backfilling complete API days after each series' stored history, up to 2024-12-31.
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
stored AS (SELECT DISTINCT * FROM bar_days),
cur AS (SELECT venue, pair, max(date) AS cursor FROM stored GROUP BY venue, pair)
SELECT * FROM stored
UNION ALL
SELECT a.* FROM api a LEFT JOIN cur USING (venue, pair)
WHERE a.date <= DATE '2024-12-31' AND (cur.cursor IS NULL OR a.date > cur.cursor)
