-- Current close against the highest close of the trailing 90 days.
WITH f AS (SELECT DISTINCT venue, pair, date, close AS v FROM bar_days),
a AS (SELECT venue, pair, max(date) AS anchor FROM f GROUP BY venue, pair),
w AS (SELECT f.* FROM f JOIN a USING (venue, pair) WHERE f.v IS NOT NULL AND f.date > a.anchor - 90)
SELECT a.venue, a.pair, a.anchor AS as_of, CAST(count(w.v) AS INTEGER) AS n, max(w.v) AS peak,
  CASE WHEN count(w.v) >= 30 AND max(w.v) <> 0 THEN (arg_max(w.v, w.date) - max(w.v)) / max(w.v) * 100 END AS drawdown_pct
FROM a LEFT JOIN w USING (venue, pair) GROUP BY a.venue, a.pair, a.anchor
