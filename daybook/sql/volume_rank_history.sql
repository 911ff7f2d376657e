-- The weekday-detrended volume rank as it stood upto every stored date.
WITH f AS (SELECT DISTINCT venue, pair, date, volume AS v FROM bar_days),
d AS (SELECT DISTINCT venue, pair, date FROM f),
w AS (
  SELECT d.venue, d.pair, d.date AS upto, f.date, f.v, isodow(f.date) AS wd
  FROM d JOIN f ON f.venue = d.venue AND f.pair = d.pair AND f.date > d.date - 730 AND f.date <= d.date
  WHERE f.v IS NOT NULL
),
m AS (SELECT venue, pair, upto, wd, avg(v) AS mu FROM w GROUP BY venue, pair, upto, wd),
r AS (SELECT w.venue, w.pair, w.upto, w.date, round(w.v - m.mu, 9) AS res FROM w JOIN m USING (venue, pair, upto, wd)),
c AS (
  SELECT r.venue, r.pair, r.upto, count(*) AS n,
    count(*) FILTER (WHERE r.res < cu.cur) AS below
  FROM r JOIN (SELECT venue, pair, upto, arg_max(res, date) AS cur FROM r GROUP BY venue, pair, upto) cu
  USING (venue, pair, upto) GROUP BY r.venue, r.pair, r.upto
)
SELECT d.venue, d.pair, d.date, CAST(coalesce(c.n, 0) AS INTEGER) AS n,
  CASE WHEN c.n >= 30 THEN CAST(c.below AS DOUBLE) * 100.0 / c.n END AS rank
FROM d LEFT JOIN c ON c.venue = d.venue AND c.pair = d.pair AND c.upto = d.date
