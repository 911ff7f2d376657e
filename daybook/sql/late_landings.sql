-- Per chain and day, blocks whose first landing came after the day was complete.
WITH blk AS (
  SELECT chain_id, height, arg_max(time, (landed_at, record_id)) AS time, min(landed_at) AS first_landing
  FROM block_headers GROUP BY chain_id, height
),
d AS (SELECT *, CAST(DATE '1970-01-01' + CAST(floor(time / 86400) AS INTEGER) AS DATE) AS date FROM blk),
st AS (SELECT DISTINCT chain_id, date FROM day_facts)
SELECT d.chain_id, d.date, CAST(count(*) AS INTEGER) AS blocks,
  CAST(count(*) FILTER (WHERE first_landing > CAST(d.date AS TIMESTAMP) + INTERVAL 26 HOUR) AS INTEGER) AS late_blocks,
  max(first_landing) AS last_landing, bool_or(st.date IS NOT NULL) AS stored
FROM d LEFT JOIN st USING (chain_id, date) GROUP BY d.chain_id, d.date
