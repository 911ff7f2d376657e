-- Change of hash_rate_ehs against the newest value at least seven days older (an as-of join).
WITH v AS (SELECT DISTINCT chain_id, date, hash_rate_ehs AS x FROM day_facts WHERE hash_rate_ehs IS NOT NULL),
s AS (SELECT DISTINCT chain_id FROM day_facts),
a AS (SELECT chain_id, max(date) AS anchor, arg_max(x, date) AS cur FROM v GROUP BY chain_id),
p AS (SELECT a.*, v.x AS prev FROM a ASOF LEFT JOIN v ON a.chain_id = v.chain_id AND a.anchor - 7 >= v.date)
SELECT s.*, p.anchor AS as_of, (p.cur - p.prev) / nullif(p.prev, 0) * 100 AS change_pct
FROM s LEFT JOIN p USING (chain_id)
