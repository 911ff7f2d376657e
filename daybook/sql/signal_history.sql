-- Chain signals as they stood at every stored date, from the rows up to that date only.
WITH f AS (SELECT DISTINCT chain_id, date, fee_subsidy AS v, hash_rate_ehs AS h FROM day_facts),
p AS (SELECT d.chain_id, d.date AS upto, f.date, f.v, f.h FROM f d JOIN f ON f.chain_id = d.chain_id AND f.date <= d.date),
w AS (
  SELECT chain_id, upto,
    count(v) FILTER (WHERE date > upto - 730) AS n,
    arg_max(v, date) FILTER (WHERE date > upto - 730 AND v IS NOT NULL) AS cur,
    quantile_cont(v, 0.1) FILTER (WHERE date > upto - 730) AS thr,
    count(h) FILTER (WHERE date > upto - 90) AS n90,
    max(h) FILTER (WHERE date > upto - 90) AS peak,
    arg_max(h, date) FILTER (WHERE date > upto - 90 AND h IS NOT NULL) AS hcur,
    max(date) FILTER (WHERE v IS NULL OR v >= 1.0) AS lb1
  FROM p GROUP BY chain_id, upto
),
y AS (
  SELECT w.chain_id, w.upto,
    count(*) FILTER (WHERE p.date > w.upto - 730 AND p.v < w.cur) AS below,
    max(p.date) FILTER (WHERE p.v IS NULL OR p.v >= w.thr) AS lbq
  FROM w JOIN p USING (chain_id, upto) GROUP BY w.chain_id, w.upto
),
z AS (
  SELECT w.chain_id, w.upto,
    count(*) FILTER (WHERE y.lbq IS NULL OR p.date > y.lbq) AS runq,
    count(*) FILTER (WHERE w.lb1 IS NULL OR p.date > w.lb1) AS run1
  FROM w JOIN y USING (chain_id, upto) JOIN p USING (chain_id, upto) GROUP BY w.chain_id, w.upto
)
SELECT f.chain_id, f.date, f.v AS fee_subsidy,
  CASE WHEN w.n >= 30 THEN CAST(y.below AS DOUBLE) * 100.0 / w.n END AS fee_rank,
  CASE WHEN w.thr IS NOT NULL THEN CAST(z.runq AS INTEGER) END AS fee_streak_pct,
  CASE WHEN w.n90 >= 30 AND w.peak <> 0 THEN (w.hcur - w.peak) / w.peak * 100 END AS hash_drawdown,
  CAST(z.run1 AS INTEGER) AS streak
FROM f JOIN w ON w.chain_id = f.chain_id AND w.upto = f.date
JOIN y ON y.chain_id = f.chain_id AND y.upto = f.date
JOIN z ON z.chain_id = f.chain_id AND z.upto = f.date
