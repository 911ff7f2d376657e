-- Newest stored block count against 144 blocks a day.
SELECT chain_id,
  max(date) FILTER (WHERE blocks_day IS NOT NULL) AS as_of,
  (CAST(arg_max(blocks_day, date) FILTER (WHERE blocks_day IS NOT NULL) AS DOUBLE) / 144 - 1) * 100 AS pace_pct
FROM day_facts GROUP BY chain_id
