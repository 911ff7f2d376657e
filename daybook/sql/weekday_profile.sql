-- Per chain and weekday: mean, median and share of the window's bottom decile.
WITH f AS (SELECT DISTINCT chain_id, date, fee_subsidy AS v FROM day_facts),
a AS (SELECT chain_id, max(date) AS anchor FROM f GROUP BY chain_id),
w AS (SELECT f.*, CAST(isodow(f.date) AS INTEGER) AS iso_weekday FROM f JOIN a USING (chain_id)
      WHERE f.v IS NOT NULL AND f.date > a.anchor - 730),
q AS (SELECT chain_id, quantile_cont(v, 0.1) AS p10 FROM w GROUP BY chain_id),
d AS (
  SELECT w.chain_id, w.iso_weekday, CAST(count(*) AS INTEGER) AS n, avg(v) AS mean, median(v) AS median,
    CAST(count(*) FILTER (WHERE v < q.p10) AS INTEGER) AS low_days
  FROM w JOIN q USING (chain_id) GROUP BY w.chain_id, w.iso_weekday
),
t AS (SELECT chain_id, sum(low_days) AS total FROM d GROUP BY chain_id)
SELECT d.*, CASE WHEN t.total > 0 THEN d.low_days * 100.0 / t.total END AS low_share
FROM d JOIN t USING (chain_id)
