-- Every day of the daily table after the backfill against the rollup of all landed blocks.
WITH roll AS (
  WITH h AS (SELECT * FROM block_headers QUALIFY row_number() OVER (PARTITION BY chain_id, height ORDER BY landed_at DESC, record_id DESC) = 1),
  s AS (SELECT * FROM block_stats QUALIFY row_number() OVER (PARTITION BY chain_id, height ORDER BY landed_at DESC, record_id DESC) = 1),
  r AS (SELECT * FROM hash_readings QUALIFY row_number() OVER (PARTITION BY chain_id, height ORDER BY landed_at DESC, record_id DESC) = 1),
  b AS (
    SELECT h.chain_id, h.height, h.time, h.difficulty, CAST(DATE '1970-01-01' + CAST(floor(h.time / 86400) AS INTEGER) AS DATE) AS date,
      s.totalfee, s.subsidy, CASE WHEN len(s.feerate_percentiles) >= 3 THEN s.feerate_percentiles[3] END AS fee_p50,
      s.total_weight, s.txs, r.net_hashps, s.record_id IS NOT NULL AS has_stats
    FROM h LEFT JOIN s USING (chain_id, height) LEFT JOIN r USING (chain_id, height)
  ),
  d AS (
    SELECT chain_id, date, count(*) AS blocks_day, avg(total_weight) AS w, median(fee_p50) AS p50,
      sum(totalfee) AS fees, sum(subsidy) AS sub, sum(txs) AS txs, max(height) AS closing_height
    FROM b GROUP BY chain_id, date HAVING bool_and(has_stats)
  )
  SELECT d.chain_id, d.date, c.net_hashps / 1e18 AS hash_rate_ehs, c.difficulty / 1e12 AS difficulty_t,
    CAST(d.blocks_day AS INTEGER) AS blocks_day, d.w / 4000000 * 100 AS block_fullness, CAST(d.p50 AS DOUBLE) AS p50_fee,
    CAST(d.fees + d.sub AS DOUBLE) / 1e8 AS miner_rev,
    CASE WHEN d.sub <> 0 THEN CAST(d.fees AS DOUBLE) / CAST(d.sub AS DOUBLE) * 100 END AS fee_subsidy,
    CAST(d.txs AS DOUBLE) / 86400 AS tx_rate,
    CASE WHEN d.closing_height % 2016 >= 10 AND c.time > p.time
      THEN (600.0 / (CAST(c.time - p.time AS DOUBLE) / (d.closing_height % 2016)) - 1) * 100 END AS retarget_proj
  FROM d JOIN b c ON c.chain_id = d.chain_id AND c.height = d.closing_height
  LEFT JOIN h p ON p.chain_id = d.chain_id AND p.height = d.closing_height - d.closing_height % 2016
),
stored AS (SELECT DISTINCT * FROM day_facts),
chains AS (SELECT DISTINCT chain_id FROM block_headers),
cur AS (SELECT c.chain_id, max(s.date) AS cursor FROM chains c LEFT JOIN stored s USING (chain_id) GROUP BY c.chain_id),
loaded AS (
  SELECT s.* FROM stored s SEMI JOIN chains USING (chain_id)
  UNION ALL
  SELECT r.* FROM roll r JOIN cur USING (chain_id) WHERE r.date >= greatest(DATE '2016-01-01', coalesce(cur.cursor + 1, DATE '2016-01-01'))
),
c AS (
  SELECT coalesce(s.chain_id, r.chain_id) AS chain_id, coalesce(s.date, r.date) AS date, s.date IS NULL AS missing, r.date IS NULL AS unsupported,
    CASE WHEN s.date IS NULL OR r.date IS NULL THEN [] ELSE list_filter([
      CASE WHEN s.hash_rate_ehs IS NOT DISTINCT FROM r.hash_rate_ehs OR coalesce(abs(s.hash_rate_ehs - r.hash_rate_ehs) <= 1e-9 * abs(r.hash_rate_ehs), false) THEN NULL ELSE 'hash_rate_ehs' END,
      CASE WHEN s.difficulty_t IS NOT DISTINCT FROM r.difficulty_t OR coalesce(abs(s.difficulty_t - r.difficulty_t) <= 1e-9 * abs(r.difficulty_t), false) THEN NULL ELSE 'difficulty_t' END,
      CASE WHEN s.blocks_day IS NOT DISTINCT FROM r.blocks_day OR coalesce(abs(s.blocks_day - r.blocks_day) <= 1e-9 * abs(r.blocks_day), false) THEN NULL ELSE 'blocks_day' END,
      CASE WHEN s.block_fullness IS NOT DISTINCT FROM r.block_fullness OR coalesce(abs(s.block_fullness - r.block_fullness) <= 1e-9 * abs(r.block_fullness), false) THEN NULL ELSE 'block_fullness' END,
      CASE WHEN s.p50_fee IS NOT DISTINCT FROM r.p50_fee OR coalesce(abs(s.p50_fee - r.p50_fee) <= 1e-9 * abs(r.p50_fee), false) THEN NULL ELSE 'p50_fee' END,
      CASE WHEN s.miner_rev IS NOT DISTINCT FROM r.miner_rev OR coalesce(abs(s.miner_rev - r.miner_rev) <= 1e-9 * abs(r.miner_rev), false) THEN NULL ELSE 'miner_rev' END,
      CASE WHEN s.fee_subsidy IS NOT DISTINCT FROM r.fee_subsidy OR coalesce(abs(s.fee_subsidy - r.fee_subsidy) <= 1e-9 * abs(r.fee_subsidy), false) THEN NULL ELSE 'fee_subsidy' END,
      CASE WHEN s.tx_rate IS NOT DISTINCT FROM r.tx_rate OR coalesce(abs(s.tx_rate - r.tx_rate) <= 1e-9 * abs(r.tx_rate), false) THEN NULL ELSE 'tx_rate' END,
      CASE WHEN s.retarget_proj IS NOT DISTINCT FROM r.retarget_proj OR coalesce(abs(s.retarget_proj - r.retarget_proj) <= 1e-9 * abs(r.retarget_proj), false) THEN NULL ELSE 'retarget_proj' END
    ], lambda x: x IS NOT NULL) END AS differing
  FROM loaded s FULL JOIN roll r ON r.chain_id = s.chain_id AND r.date = s.date
)
SELECT chain_id, date, CASE WHEN missing THEN 'missing' WHEN unsupported THEN 'unsupported' WHEN len(differing) = 0 THEN 'equal' ELSE 'differs' END AS state, differing
FROM c WHERE date <= DATE '2024-12-31'
