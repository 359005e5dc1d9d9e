WITH first AS (
  SELECT seq, arg_min(ingest_ts, (ingest_ts, collector, line)) AS ingest_ts,
         arg_min(collector, (ingest_ts, collector, line)) AS collector,
         arg_min(line, (ingest_ts, collector, line)) AS line
  FROM raw_lines GROUP BY seq),
t AS (SELECT time_bucket(INTERVAL 1 HOUR, ingest_ts, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS hour, length(line) AS raw, length(regexp_replace(translate(regexp_replace(replace(regexp_replace(line, '(^|[^\p{L}\p{N}_])(?:RT:)+', '\1', 'g'), '#', ''), 'http[^\x09-\x0D\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|www[^\n][^\x09-\x0D\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', '', 'g'), chr(34) || chr(10), ''), '^[\x09-\x0D\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x09-\x0D\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS clean FROM first)
SELECT hour, count(*) AS lines, avg(raw) AS mean_raw_chars, CAST(max(raw) AS INTEGER) AS max_raw_chars,
       avg(clean) AS mean_clean_chars, CAST(max(clean) AS INTEGER) AS max_clean_chars
FROM t GROUP BY hour
