-- One typed row per block with a header; of repeated landings the newest counts.
WITH h AS (SELECT * FROM block_headers QUALIFY row_number() OVER (PARTITION BY chain_id, height ORDER BY landed_at DESC, record_id DESC) = 1),
s AS (SELECT * FROM block_stats QUALIFY row_number() OVER (PARTITION BY chain_id, height ORDER BY landed_at DESC, record_id DESC) = 1),
r AS (SELECT * FROM hash_readings QUALIFY row_number() OVER (PARTITION BY chain_id, height ORDER BY landed_at DESC, record_id DESC) = 1)
SELECT h.chain_id, h.height, h.time, CAST(DATE '1970-01-01' + CAST(floor(h.time / 86400) AS INTEGER) AS DATE) AS date,
  h.difficulty, s.totalfee, s.subsidy,
  CASE WHEN len(s.feerate_percentiles) >= 3 THEN s.feerate_percentiles[3] END AS fee_p50,
  s.total_weight, s.txs, r.net_hashps, s.record_id IS NOT NULL AS has_stats
FROM h LEFT JOIN s USING (chain_id, height) LEFT JOIN r USING (chain_id, height)
