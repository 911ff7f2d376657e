-- Newest run of rows with a fee ratio below 1.0.
WITH f AS (SELECT DISTINCT chain_id, date, fee_subsidy AS v FROM day_facts),
b AS (SELECT chain_id, max(date) AS as_of, max(CASE WHEN v IS NULL OR v >= 1.0 THEN date END) AS lb FROM f GROUP BY chain_id)
SELECT b.chain_id, b.as_of,
  CAST((SELECT count(*) FROM f WHERE f.chain_id = b.chain_id AND (b.lb IS NULL OR f.date > b.lb)) AS INTEGER) AS streak
FROM b
