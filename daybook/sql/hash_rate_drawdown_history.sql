-- At every stored date, how far the current hash rate lies below the trailing 90-day high, in percent.
WITH f AS (SELECT DISTINCT chain_id, date, hash_rate_ehs AS v FROM day_facts),
c AS (
  SELECT a.chain_id, a.date,
    (SELECT count(b.v) FROM f b WHERE b.chain_id = a.chain_id AND b.date > a.date - 90 AND b.date <= a.date) AS n,
    (SELECT max(b.v) FROM f b WHERE b.chain_id = a.chain_id AND b.date > a.date - 90 AND b.date <= a.date) AS peak,
    (SELECT arg_max(b.v, b.date) FROM f b WHERE b.chain_id = a.chain_id AND b.v IS NOT NULL
       AND b.date > a.date - 90 AND b.date <= a.date) AS cur
  FROM f a
)
SELECT chain_id, date, CAST(n AS INTEGER) AS n, peak,
  CASE WHEN n >= 30 AND peak <> 0 THEN (cur - peak) / peak * 100 END AS drawdown_pct
FROM c
