-- Newest stored date on or before each cut-off, per series of both tables.
WITH c AS (SELECT DISTINCT regime, as_of FROM cutoffs),
s AS (
  SELECT DISTINCT 'day_facts' AS table_name, CAST(chain_id AS VARCHAR) AS series, date FROM day_facts
  UNION ALL
  SELECT DISTINCT 'bar_days', venue || '|' || pair, date FROM bar_days
),
k AS (SELECT DISTINCT table_name, series FROM s)
SELECT c.regime, c.as_of, k.table_name, k.series,
  (SELECT max(date) FROM s WHERE s.table_name = k.table_name AND s.series = k.series AND s.date <= c.as_of) AS anchor,
  (SELECT count(*) FROM s WHERE s.table_name = k.table_name AND s.series = k.series AND s.date <= c.as_of) AS rows_before
FROM c CROSS JOIN k
