-- For every valued day, the change against the newest value at least seven days older.
WITH v AS (SELECT DISTINCT chain_id, date, hash_rate_ehs AS x FROM day_facts WHERE hash_rate_ehs IS NOT NULL)
SELECT a.chain_id, a.date, (a.x - b.x) / nullif(b.x, 0) * 100 AS change_pct
FROM v a ASOF LEFT JOIN v b ON a.chain_id = b.chain_id AND a.date - 7 >= b.date
