-- Newest run of rows below the chain's own 730-day 10th percentile.
WITH f AS (SELECT DISTINCT chain_id, date, fee_subsidy AS v FROM day_facts),
a AS (SELECT chain_id, max(date) AS anchor FROM f GROUP BY chain_id),
q AS (
  SELECT a.chain_id, a.anchor, quantile_cont(w.v, 0.1) AS thr
  FROM a LEFT JOIN (SELECT f.* FROM f JOIN a USING (chain_id) WHERE f.v IS NOT NULL AND f.date > a.anchor - 730) w
  USING (chain_id) GROUP BY a.chain_id, a.anchor
),
b AS (
  SELECT q.chain_id, q.anchor, q.thr, max(CASE WHEN f.v IS NULL OR f.v >= q.thr THEN f.date END) AS lb
  FROM q JOIN f USING (chain_id) GROUP BY q.chain_id, q.anchor, q.thr
)
SELECT chain_id, anchor AS as_of, thr AS threshold,
  CASE WHEN thr IS NOT NULL THEN CAST((SELECT count(*) FROM f WHERE f.chain_id = b.chain_id
    AND (b.lb IS NULL OR f.date > b.lb)) AS INTEGER) END AS streak
FROM b
