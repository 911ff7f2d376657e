-- Status of every pending rollup and bar day of the scheduled load at 2025-01-01 06:00.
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
  SELECT DISTINCT venue, pair, date FROM candles WHERE date <= CAST(fetched_at - INTERVAL 2 HOUR AS DATE) - 1
),
hd AS (SELECT * FROM block_headers QUALIFY row_number() OVER (PARTITION BY chain_id, height ORDER BY landed_at DESC, record_id DESC) = 1),
blk AS (
  SELECT hd.chain_id, CAST(DATE '1970-01-01' + CAST(floor(hd.time / 86400) AS INTEGER) AS DATE) AS date,
    bool_and(st.height IS NOT NULL) AS all_stats
  FROM hd LEFT JOIN (SELECT DISTINCT chain_id, height FROM block_stats) st USING (chain_id, height)
  GROUP BY 1, 2
),
ccur AS (
  SELECT c.chain_id, max(f.date) AS cursor FROM (SELECT DISTINCT chain_id FROM block_headers) c
  LEFT JOIN day_facts f USING (chain_id) GROUP BY c.chain_id
),
cpend AS (
  SELECT chain_id, CAST(unnest(generate_series(coalesce(cursor + 1, DATE '2024-12-31'), DATE '2024-12-31', INTERVAL 1 DAY)) AS DATE) AS date
  FROM ccur WHERE coalesce(cursor + 1, DATE '2024-12-31') <= DATE '2024-12-31'
),
bcur AS (
  SELECT s.venue, s.pair, max(b.date) AS cursor FROM (SELECT DISTINCT venue, pair FROM ohlc_responses) s
  LEFT JOIN bar_days b USING (venue, pair) GROUP BY s.venue, s.pair
),
bpend AS (
  SELECT venue, pair, CAST(unnest(generate_series(coalesce(cursor + 1, DATE '2024-12-31'), DATE '2024-12-31', INTERVAL 1 DAY)) AS DATE) AS date
  FROM bcur WHERE coalesce(cursor + 1, DATE '2024-12-31') <= DATE '2024-12-31'
)
SELECT 'rollup' AS domain, CAST(p.chain_id AS VARCHAR) AS series, p.date,
  CASE WHEN b.date IS NULL THEN 'empty' WHEN NOT b.all_stats THEN 'failed' ELSE 'written' END AS status
FROM cpend p LEFT JOIN blk b USING (chain_id, date)
UNION ALL
SELECT 'bars', p.venue || '|' || p.pair, p.date, CASE WHEN a.date IS NULL THEN 'missing' ELSE 'written' END
FROM bpend p LEFT JOIN api a USING (venue, pair, date)
