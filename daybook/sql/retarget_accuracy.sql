-- Error of the projected difficulty change by chain and tenth of the 2,016-block period.
WITH h AS (SELECT * FROM block_headers QUALIFY row_number() OVER (PARTITION BY chain_id, height ORDER BY landed_at DESC, record_id DESC) = 1),
p AS (SELECT chain_id, height // 2016 AS period, arg_min(difficulty, height) AS difficulty FROM h GROUP BY ALL),
e AS (
  SELECT b.chain_id, CAST(10 * (b.height % 2016) // 2016 AS INTEGER) AS tenth,
    (600.0 / (CAST(b.time - s.time AS DOUBLE) / (b.height % 2016)) - 1) * 100 - (n.difficulty / p.difficulty - 1) * 100 AS error
  FROM h b
  JOIN h s ON s.chain_id = b.chain_id AND s.height = b.height - b.height % 2016
  JOIN p ON p.chain_id = b.chain_id AND p.period = b.height // 2016
  JOIN p n ON n.chain_id = b.chain_id AND n.period = p.period + 1
  WHERE b.height % 2016 >= 10 AND b.time > s.time AND p.difficulty <> 0
)
SELECT chain_id, tenth, count(*) AS blocks, avg(error) AS mean_error, avg(abs(error)) AS mean_abs_error FROM e GROUP BY chain_id, tenth
