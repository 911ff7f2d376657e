-- Dates inside each bar series' stored span with no bar, with the length of their gap.
WITH d AS (SELECT DISTINCT venue, pair, date FROM bar_days),
span AS (SELECT venue, pair, min(date) AS lo, max(date) AS hi FROM d GROUP BY venue, pair),
cal AS (SELECT venue, pair, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM span),
miss AS (SELECT cal.* FROM cal LEFT JOIN d USING (venue, pair, date) WHERE d.date IS NULL)
SELECT m.venue, m.pair, m.date,
  CAST((SELECT min(date) FROM d WHERE d.venue = m.venue AND d.pair = m.pair AND d.date > m.date)
     - (SELECT max(date) FROM d WHERE d.venue = m.venue AND d.pair = m.pair AND d.date < m.date) - 1 AS INTEGER) AS gap_len
FROM miss m
