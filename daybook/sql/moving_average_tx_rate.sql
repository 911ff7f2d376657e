-- Mean transaction rate over each stored row and the six rows before it.
WITH f AS (
  SELECT *, row_number() OVER (PARTITION BY chain_id ORDER BY date) AS rn
  FROM (SELECT DISTINCT chain_id, date, tx_rate FROM day_facts)
)
SELECT a.chain_id, a.date, a.tx_rate, avg(b.tx_rate) AS ma7
FROM f a JOIN f b ON a.chain_id = b.chain_id AND b.rn BETWEEN a.rn - 6 AND a.rn
GROUP BY a.chain_id, a.date, a.tx_rate
