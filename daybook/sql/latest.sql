-- Newest stored row of every chain, copied whole.
SELECT DISTINCT f.*
FROM day_facts f
JOIN (SELECT chain_id, max(date) AS date FROM day_facts GROUP BY chain_id) m USING (chain_id, date)
