-- Dates inside each chain's stored span with no stored row, with the length of their gap.
WITH d AS (SELECT DISTINCT chain_id, date FROM day_facts),
span AS (SELECT chain_id, min(date) AS lo, max(date) AS hi FROM d GROUP BY chain_id),
cal AS (SELECT chain_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM span),
miss AS (SELECT cal.* FROM cal LEFT JOIN d USING (chain_id, date) WHERE d.date IS NULL)
SELECT m.chain_id, m.date,
  CAST((SELECT min(date) FROM d WHERE d.chain_id = m.chain_id AND d.date > m.date)
     - (SELECT max(date) FROM d WHERE d.chain_id = m.chain_id AND d.date < m.date) - 1 AS INTEGER) AS gap_len
FROM miss m
