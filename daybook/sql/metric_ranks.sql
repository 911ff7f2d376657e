-- Percentile rank of every metric's current value in the trailing 730 days.
WITH f AS (SELECT DISTINCT * FROM day_facts),
l AS (
  SELECT chain_id, date, metric, v FROM (SELECT chain_id, date,
      CAST(hash_rate_ehs AS DOUBLE) AS hash_rate_ehs, CAST(difficulty_t AS DOUBLE) AS difficulty_t,
      CAST(blocks_day AS DOUBLE) AS blocks_day, CAST(block_fullness AS DOUBLE) AS block_fullness,
      CAST(p50_fee AS DOUBLE) AS p50_fee, CAST(miner_rev AS DOUBLE) AS miner_rev,
      CAST(fee_subsidy AS DOUBLE) AS fee_subsidy, CAST(tx_rate AS DOUBLE) AS tx_rate,
      CAST(retarget_proj AS DOUBLE) AS retarget_proj FROM f)
  UNPIVOT (v FOR metric IN (hash_rate_ehs, difficulty_t, blocks_day, block_fullness, p50_fee, miner_rev,
    fee_subsidy, tx_rate, retarget_proj))
),
m AS (SELECT * FROM (SELECT DISTINCT chain_id FROM f) CROSS JOIN (VALUES ('hash_rate_ehs'), ('difficulty_t'),
  ('blocks_day'), ('block_fullness'), ('p50_fee'), ('miner_rev'), ('fee_subsidy'), ('tx_rate'), ('retarget_proj')) t(metric)),
a AS (SELECT chain_id, max(date) AS anchor FROM f GROUP BY chain_id),
w AS (SELECT l.* FROM l JOIN a USING (chain_id) WHERE l.v IS NOT NULL AND l.date > a.anchor - 730),
c AS (SELECT chain_id, metric, arg_max(v, date) AS cur, count(*) AS n FROM w GROUP BY chain_id, metric)
SELECT m.chain_id, m.metric, a.anchor AS as_of, CAST(coalesce(c.n, 0) AS INTEGER) AS n, c.cur AS current,
  CASE WHEN c.n >= 30 THEN CAST((SELECT count(*) FROM w WHERE w.chain_id = m.chain_id
    AND w.metric = m.metric AND w.v < c.cur) AS DOUBLE) * 100.0 / c.n END AS rank
FROM m JOIN a USING (chain_id) LEFT JOIN c USING (chain_id, metric)
