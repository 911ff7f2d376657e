-- Per chain and day, from its first block's day to 2024-12-31: whether the rollup could load.
WITH h AS (SELECT * FROM block_headers QUALIFY row_number() OVER (PARTITION BY chain_id, height ORDER BY landed_at DESC, record_id DESC) = 1),
s AS (SELECT DISTINCT chain_id, height FROM block_stats),
b AS (SELECT h.chain_id, CAST(DATE '1970-01-01' + CAST(floor(h.time / 86400) AS INTEGER) AS DATE) AS date,
        s.height IS NOT NULL AS has_stats, h.time FROM h LEFT JOIN s USING (chain_id, height)),
per AS (SELECT chain_id, date, count(*) AS blocks, count(*) FILTER (WHERE NOT has_stats) AS missing FROM b GROUP BY chain_id, date),
cal AS (
  SELECT chain_id, CAST(unnest(generate_series(CAST(DATE '1970-01-01' + CAST(floor(min(time) / 86400) AS INTEGER) AS DATE),
    DATE '2024-12-31', INTERVAL 1 DAY)) AS DATE) AS date FROM b GROUP BY chain_id
),
st AS (SELECT DISTINCT chain_id, date FROM day_facts)
SELECT cal.chain_id, cal.date,
  CASE WHEN per.blocks IS NULL THEN 'empty' WHEN per.missing > 0 THEN 'failed' ELSE 'ok' END AS status,
  CAST(coalesce(per.blocks, 0) AS INTEGER) AS blocks, CAST(coalesce(per.missing, 0) AS INTEGER) AS missing_stats,
  st.date IS NOT NULL AS stored
FROM cal LEFT JOIN per USING (chain_id, date) LEFT JOIN st USING (chain_id, date)
