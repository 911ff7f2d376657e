-- Five signals at every labelled cut-off and at the newest stored date, per chain, without look-ahead.
WITH f AS (SELECT DISTINCT chain_id, date, fee_subsidy AS v, hash_rate_ehs AS h FROM day_facts),
cuts AS (
  SELECT DISTINCT regime, as_of FROM cutoffs
  UNION ALL SELECT 'latest', max(date) FROM day_facts
),
chains AS (SELECT DISTINCT chain_id FROM f),
pairs AS (SELECT * FROM cuts CROSS JOIN chains),
p AS (SELECT k.regime, k.as_of, k.chain_id, f.date, f.v, f.h FROM pairs k JOIN f ON f.chain_id = k.chain_id AND f.date <= k.as_of),
a AS (SELECT regime, as_of, chain_id, max(date) AS anchor FROM p GROUP BY ALL),
pa AS (SELECT p.*, a.anchor FROM p JOIN a USING (regime, as_of, chain_id)),
w AS (
  SELECT regime, as_of, chain_id, anchor,
    arg_max_null(v, date) AS fee_now,
    count(v) FILTER (WHERE date > anchor - 730) AS n,
    arg_max(v, date) FILTER (WHERE date > anchor - 730 AND v IS NOT NULL) AS cur,
    quantile_cont(v, 0.1) FILTER (WHERE date > anchor - 730) AS thr,
    count(h) FILTER (WHERE date > anchor - 90) AS n90,
    max(h) FILTER (WHERE date > anchor - 90) AS peak,
    arg_max(h, date) FILTER (WHERE date > anchor - 90 AND h IS NOT NULL) AS hcur
  FROM pa GROUP BY ALL
),
y AS (
  SELECT w.regime, w.as_of, w.chain_id,
    count(*) FILTER (WHERE pa.date > w.anchor - 730 AND pa.v < w.cur) AS below,
    max(pa.date) FILTER (WHERE pa.v IS NULL OR pa.v >= w.thr) AS lbq
  FROM w JOIN pa USING (regime, as_of, chain_id) GROUP BY ALL
),
z AS (
  SELECT y.regime, y.as_of, y.chain_id, count(*) FILTER (WHERE y.lbq IS NULL OR pa.date > y.lbq) AS runq
  FROM y JOIN pa USING (regime, as_of, chain_id) GROUP BY ALL
),
b AS (SELECT DISTINCT date, volume AS vol FROM bar_days WHERE venue = 'harbor' AND pair = 'BTC/USD'),
bp AS (SELECT k.regime, k.as_of, b.date, b.vol FROM cuts k JOIN b ON b.date <= k.as_of),
ba AS (SELECT regime, as_of, max(date) AS anchor FROM bp GROUP BY ALL),
bw AS (
  SELECT bp.regime, bp.as_of, bp.date, bp.vol, isodow(bp.date) AS wd FROM bp JOIN ba USING (regime, as_of)
  WHERE bp.vol IS NOT NULL AND bp.date > ba.anchor - 730
),
bm AS (SELECT regime, as_of, wd, avg(vol) AS mu FROM bw GROUP BY ALL),
br AS (SELECT bw.regime, bw.as_of, bw.date, round(bw.vol - bm.mu, 9) AS res FROM bw JOIN bm USING (regime, as_of, wd)),
bc AS (SELECT regime, as_of, arg_max(res, date) AS cur, count(*) AS n FROM br GROUP BY ALL),
vr AS (
  SELECT bc.regime, bc.as_of,
    CASE WHEN bc.n >= 30 THEN CAST(count(*) FILTER (WHERE br.res < bc.cur) AS DOUBLE) * 100.0 / bc.n END AS volume_rank
  FROM bc JOIN br USING (regime, as_of) GROUP BY bc.regime, bc.as_of, bc.n, bc.cur
)
SELECT k.regime, k.as_of, k.chain_id, w.anchor, w.fee_now AS fee_subsidy,
  CASE WHEN w.n >= 30 THEN CAST(y.below AS DOUBLE) * 100.0 / w.n END AS fee_rank,
  CASE WHEN w.thr IS NOT NULL THEN CAST(z.runq AS INTEGER) END AS fee_streak_pct,
  CASE WHEN w.n90 >= 30 AND w.peak <> 0 THEN (w.hcur - w.peak) / w.peak * 100 END AS hash_drawdown,
  vr.volume_rank
FROM pairs k
LEFT JOIN w USING (regime, as_of, chain_id)
LEFT JOIN y USING (regime, as_of, chain_id)
LEFT JOIN z USING (regime, as_of, chain_id)
LEFT JOIN vr USING (regime, as_of)
