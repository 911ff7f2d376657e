-- 10th percentile of the fee ratio over the trailing 730 days.
WITH f AS (SELECT DISTINCT chain_id, date, fee_subsidy AS v FROM day_facts),
a AS (SELECT chain_id, max(date) AS anchor FROM f GROUP BY chain_id),
w AS (SELECT f.* FROM f JOIN a USING (chain_id) WHERE f.v IS NOT NULL AND f.date > a.anchor - 730)
SELECT a.chain_id, a.anchor AS as_of, CAST(count(w.v) AS INTEGER) AS n, quantile_cont(w.v, 0.1) AS p10
FROM a LEFT JOIN w USING (chain_id) GROUP BY a.chain_id, a.anchor
