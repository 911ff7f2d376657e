-- At every stored date, the rank of the seven-day mean fee ratio within the trailing 730 days.
WITH f AS (SELECT DISTINCT chain_id, date, fee_subsidy AS v FROM day_facts),
s AS (
  SELECT x.chain_id, x.date,
    CASE WHEN x.v IS NOT NULL THEN
      round((SELECT avg(y.v) FROM f y WHERE y.chain_id = x.chain_id AND y.v IS NOT NULL
             AND y.date > x.date - 7 AND y.date <= x.date), 9)
    END AS sv
  FROM f x
),
c AS (
  SELECT a.chain_id, a.date,
    (SELECT count(b.sv) FROM s b WHERE b.chain_id = a.chain_id AND b.date > a.date - 730 AND b.date <= a.date) AS n,
    (SELECT arg_max(b.sv, b.date) FROM s b WHERE b.chain_id = a.chain_id AND b.sv IS NOT NULL
       AND b.date > a.date - 730 AND b.date <= a.date) AS cur
  FROM s a
)
SELECT c.chain_id, c.date, CAST(c.n AS INTEGER) AS n,
  CASE WHEN c.n >= 30 THEN
    CAST((SELECT count(*) FROM s b WHERE b.chain_id = c.chain_id AND b.date > c.date - 730
          AND b.date <= c.date AND b.sv < c.cur) AS DOUBLE) * 100.0 / c.n
  END AS rank
FROM c
