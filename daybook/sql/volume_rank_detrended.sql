-- Rank of the newest weekday-detrended volume within the trailing 730 days.
WITH f AS (SELECT DISTINCT venue, pair, date, volume AS v FROM bar_days),
a AS (SELECT venue, pair, max(date) AS anchor FROM f GROUP BY venue, pair),
w AS (SELECT f.*, isodow(f.date) AS wd FROM f JOIN a USING (venue, pair)
      WHERE f.v IS NOT NULL AND f.date > a.anchor - 730),
m AS (SELECT venue, pair, wd, avg(v) AS mu FROM w GROUP BY venue, pair, wd),
r AS (SELECT w.venue, w.pair, w.date, round(w.v - m.mu, 9) AS res FROM w JOIN m USING (venue, pair, wd)),
c AS (SELECT venue, pair, arg_max(res, date) AS cur, count(*) AS n FROM r GROUP BY venue, pair)
SELECT a.venue, a.pair, a.anchor AS as_of, c.cur AS current, CAST(coalesce(c.n, 0) AS INTEGER) AS n,
  CASE WHEN c.n >= 30 THEN CAST((SELECT count(*) FROM r WHERE r.venue = a.venue AND r.pair = a.pair
    AND r.res < c.cur) AS DOUBLE) * 100.0 / c.n END AS rank
FROM a LEFT JOIN c USING (venue, pair)
