-- Each trailing-window fee ratio minus the window's mean for its ISO weekday.
WITH f AS (SELECT DISTINCT chain_id, date, fee_subsidy AS v FROM day_facts),
a AS (SELECT chain_id, max(date) AS anchor FROM f GROUP BY chain_id),
w AS (SELECT f.*, CAST(isodow(f.date) AS INTEGER) AS iso_weekday FROM f JOIN a USING (chain_id)
      WHERE f.v IS NOT NULL AND f.date > a.anchor - 730),
m AS (SELECT chain_id, iso_weekday, avg(v) AS weekday_mean FROM w GROUP BY chain_id, iso_weekday)
SELECT w.chain_id, w.date, w.iso_weekday, m.weekday_mean, w.v - m.weekday_mean AS residual
FROM w JOIN m USING (chain_id, iso_weekday)
