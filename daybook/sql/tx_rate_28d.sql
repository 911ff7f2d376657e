-- Transaction rate smoothed over the trailing 28 calendar days.
WITH v AS (SELECT DISTINCT chain_id, date, tx_rate FROM day_facts WHERE tx_rate IS NOT NULL)
SELECT a.chain_id, a.date, avg(b.tx_rate) AS tx_rate_28d
FROM v a JOIN v b ON a.chain_id = b.chain_id AND b.date > a.date - 28 AND b.date <= a.date
GROUP BY a.chain_id, a.date
