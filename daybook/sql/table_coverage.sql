-- First date, last date and row counts of every series in both stored tables.
SELECT 'day_facts' AS table_name, CAST(chain_id AS VARCHAR) AS series, min(date) AS first_date, max(date) AS last_date,
  count(*) AS rows, count(fee_subsidy) AS valued_rows
FROM (SELECT DISTINCT * FROM day_facts) GROUP BY chain_id
UNION ALL
SELECT 'bar_days', venue || '|' || pair, min(date), max(date), count(*), count(close)
FROM (SELECT DISTINCT * FROM bar_days) GROUP BY venue, pair
