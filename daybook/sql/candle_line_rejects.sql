-- CSV lines that give no bar, with the reason.
WITH p AS (SELECT *, string_split(trim(line, E' \t\r\n\x0B\x0C'), ',') AS f FROM candle_lines),
n AS (
  SELECT line_id, file_name, line_no, line, len(f) AS nf,
    CASE WHEN regexp_full_match(trim(f[1]), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(f[1]) AS DOUBLE) END AS ts,
    CASE WHEN regexp_full_match(trim(f[5]), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(f[5]) AS DOUBLE) END AS close
  FROM p
)
SELECT line_id, file_name, line_no,
  CASE WHEN nf < 5 THEN 'short' WHEN ts IS NULL OR NOT isfinite(ts) THEN 'bad_ts' ELSE 'bad_close' END AS reason,
  line AS raw
FROM n WHERE nf < 5 OR ts IS NULL OR NOT isfinite(ts) OR close IS NULL OR NOT isfinite(close)
