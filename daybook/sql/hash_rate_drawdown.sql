-- Current hash rate against the highest of the trailing 90 days.
WITH f AS (SELECT DISTINCT chain_id, date, hash_rate_ehs AS v FROM day_facts),
a AS (SELECT chain_id, max(date) AS anchor FROM f GROUP BY chain_id),
w AS (SELECT f.chain_id, f.date, f.v FROM f JOIN a USING (chain_id) WHERE f.v IS NOT NULL AND f.date > a.anchor - 90)
SELECT a.chain_id, a.anchor AS as_of, CAST(count(w.v) AS INTEGER) AS n, max(w.v) AS peak,
  CASE WHEN count(w.v) >= 30 AND max(w.v) <> 0 THEN (arg_max(w.v, w.date) - max(w.v)) / max(w.v) * 100 END AS drawdown_pct
FROM a LEFT JOIN w USING (chain_id) GROUP BY a.chain_id, a.anchor
