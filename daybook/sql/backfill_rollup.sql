-- The daily table after resuming every chain's rollup history from its cursor to 2024-12-31.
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
cur AS (SELECT c.chain_id, max(s.date) AS cursor FROM chains c LEFT JOIN stored s USING (chain_id) GROUP BY c.chain_id)
SELECT * FROM stored
UNION ALL
SELECT r.* FROM roll r JOIN cur USING (chain_id)
WHERE r.date <= DATE '2024-12-31' AND r.date >= greatest(DATE '2016-01-01', coalesce(cur.cursor + 1, DATE '2016-01-01'))
