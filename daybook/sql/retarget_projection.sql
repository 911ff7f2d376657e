-- Projected difficulty change of each block's 2,016-block period at that block.
WITH h AS (SELECT * FROM block_headers QUALIFY row_number() OVER (PARTITION BY chain_id, height ORDER BY landed_at DESC, record_id DESC) = 1)
SELECT b.chain_id, b.height, CAST(b.height % 2016 AS INTEGER) AS blocks_into_period,
  CASE WHEN b.height % 2016 >= 10 AND b.time > s.time
    THEN (600.0 / (CAST(b.time - s.time AS DOUBLE) / (b.height % 2016)) - 1) * 100 END AS retarget_proj
FROM h b LEFT JOIN h s ON s.chain_id = b.chain_id AND s.height = b.height - b.height % 2016
