-- Per chain and UTC day, the closing block (greatest height) and its values.
WITH h AS (SELECT * FROM block_headers QUALIFY row_number() OVER (PARTITION BY chain_id, height ORDER BY landed_at DESC, record_id DESC) = 1),
r AS (SELECT * FROM hash_readings QUALIFY row_number() OVER (PARTITION BY chain_id, height ORDER BY landed_at DESC, record_id DESC) = 1),
b AS (SELECT h.*, r.net_hashps, CAST(DATE '1970-01-01' + CAST(floor(h.time / 86400) AS INTEGER) AS DATE) AS date
      FROM h LEFT JOIN r USING (chain_id, height)),
c AS (SELECT chain_id, date, max(height) AS closing_height, max(time) AS latest_time FROM b GROUP BY chain_id, date)
SELECT c.chain_id, c.date, c.closing_height, b.time AS closing_time, c.latest_time,
  b.difficulty / 1e12 AS difficulty_t, b.net_hashps / 1e18 AS hash_rate_ehs
FROM c JOIN b ON b.chain_id = c.chain_id AND b.height = c.closing_height
