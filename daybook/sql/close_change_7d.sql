-- Change of close against the newest value at least seven days older (an as-of join).
WITH v AS (SELECT DISTINCT venue, pair, date, close AS x FROM bar_days WHERE close IS NOT NULL),
s AS (SELECT DISTINCT venue, pair FROM bar_days),
a AS (SELECT venue, pair, max(date) AS anchor, arg_max(x, date) AS cur FROM v GROUP BY venue, pair),
p AS (SELECT a.*, v.x AS prev FROM a ASOF LEFT JOIN v ON a.venue = v.venue AND a.pair = v.pair AND a.anchor - 7 >= v.date)
SELECT s.*, p.anchor AS as_of, (p.cur - p.prev) / nullif(p.prev, 0) * 100 AS change_pct
FROM s LEFT JOIN p USING (venue, pair)
