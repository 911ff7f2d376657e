-- Percentile rank of the current fee ratio in the trailing 730 days of each chain's newest date.
WITH f AS (SELECT DISTINCT chain_id, date, fee_subsidy AS v FROM day_facts),
a AS (SELECT chain_id, max(date) AS anchor FROM f GROUP BY chain_id),
w AS (
  SELECT f.chain_id, f.date, f.v FROM f JOIN a USING (chain_id)
  WHERE f.v IS NOT NULL AND f.date > a.anchor - 730 AND f.date <= a.anchor
),
c AS (SELECT chain_id, arg_max(v, date) AS cur, count(*) AS n FROM w GROUP BY chain_id)
SELECT a.chain_id, a.anchor AS as_of, c.cur AS current, CAST(coalesce(c.n, 0) AS INTEGER) AS n,
  CASE WHEN c.n >= 30 THEN
    CAST((SELECT count(*) FROM w WHERE w.chain_id = a.chain_id AND w.v < c.cur) AS DOUBLE) * 100.0 / c.n
  END AS rank
FROM a LEFT JOIN c USING (chain_id)
