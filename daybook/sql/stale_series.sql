-- Series lagging more than two days behind the last complete day, 2024-12-31.
SELECT table_name, series, last_date, days_behind, days_behind > 2 AS stale FROM (
  SELECT 'day_facts' AS table_name, CAST(chain_id AS VARCHAR) AS series, max(date) AS last_date,
    CAST(DATE '2024-12-31' - max(date) AS INTEGER) AS days_behind FROM day_facts GROUP BY chain_id
  UNION ALL
  SELECT 'bar_days', venue || '|' || pair, max(date), CAST(DATE '2024-12-31' - max(date) AS INTEGER)
  FROM bar_days GROUP BY venue, pair
)
