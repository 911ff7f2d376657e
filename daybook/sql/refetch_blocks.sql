-- Runs of heights that a feed lacks within its chain's span, and the days that wait for missing statistics.
WITH landed AS (
  SELECT chain_id, 'headers' AS feed, height FROM block_headers UNION
  SELECT chain_id, 'stats', height FROM block_stats UNION
  SELECT chain_id, 'hash_rate', height FROM hash_readings
),
span AS (SELECT chain_id, min(height) AS lo, max(height) AS hi FROM landed GROUP BY chain_id),
wanted AS (SELECT chain_id, feed, unnest(range(lo, hi + 1)) AS height FROM span, (VALUES ('headers'), ('stats'), ('hash_rate')) AS f(feed)),
gone AS (
  SELECT *, height - row_number() OVER (PARTITION BY chain_id, feed ORDER BY height) AS run
  FROM wanted ANTI JOIN landed USING (chain_id, feed, height)
),
h AS (
  SELECT chain_id, height, CAST(DATE '1970-01-01' + CAST(floor(time / 86400) AS INTEGER) AS DATE) AS date FROM block_headers
  QUALIFY row_number() OVER (PARTITION BY chain_id, height ORDER BY landed_at DESC, record_id DESC) = 1
)
SELECT chain_id, feed, min(height) AS first_height, max(height) AS last_height, count(*) AS blocks,
  coalesce(list(DISTINCT date ORDER BY date) FILTER (WHERE feed = 'stats' AND date IS NOT NULL), []) AS held_days
FROM gone LEFT JOIN h USING (chain_id, height)
GROUP BY chain_id, feed, run
