-- Days each chain with blocks still has to load, up to the last complete day 2024-12-31.
WITH c AS (SELECT DISTINCT chain_id FROM block_headers),
k AS (SELECT c.chain_id, max(f.date) AS cursor FROM c LEFT JOIN day_facts f USING (chain_id) GROUP BY c.chain_id)
SELECT chain_id, CAST(unnest(generate_series(coalesce(cursor + 1, DATE '2024-12-31'), DATE '2024-12-31', INTERVAL 1 DAY)) AS DATE) AS date
FROM k WHERE coalesce(cursor + 1, DATE '2024-12-31') <= DATE '2024-12-31'
