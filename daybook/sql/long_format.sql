-- The stored rollup in long form, one row per chain, date and metric.
WITH f AS (
  SELECT DISTINCT chain_id, date,
    CAST(hash_rate_ehs AS DOUBLE) AS hash_rate_ehs, CAST(difficulty_t AS DOUBLE) AS difficulty_t,
    CAST(blocks_day AS DOUBLE) AS blocks_day, CAST(block_fullness AS DOUBLE) AS block_fullness,
    CAST(p50_fee AS DOUBLE) AS p50_fee, CAST(miner_rev AS DOUBLE) AS miner_rev,
    CAST(fee_subsidy AS DOUBLE) AS fee_subsidy, CAST(tx_rate AS DOUBLE) AS tx_rate,
    CAST(retarget_proj AS DOUBLE) AS retarget_proj
  FROM day_facts
)
SELECT chain_id, date, metric, value FROM f UNPIVOT INCLUDE NULLS (value FOR metric IN (
  hash_rate_ehs, difficulty_t, blocks_day, block_fullness, p50_fee, miner_rev, fee_subsidy, tx_rate, retarget_proj))
