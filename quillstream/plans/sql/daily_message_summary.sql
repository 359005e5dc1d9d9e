WITH per AS (
  SELECT seq, count(*) AS deliveries, arg_min(ingest_ts, (ingest_ts, collector, line)) AS ingest_ts,
         arg_min(line, (ingest_ts, collector, line)) AS line FROM raw_lines GROUP BY seq),
t AS (SELECT (timezone('UTC', ingest_ts))::DATE AS day, deliveries, regexp_matches(line, '(^|[^\p{L}\p{N}_])RT:') AS rt, regexp_replace(translate(regexp_replace(replace(regexp_replace(line, '(^|[^\p{L}\p{N}_])(?:RT:)+', '\1', 'g'), '#', ''), 'http[^\x09-\x0D\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|www[^\n][^\x09-\x0D\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', '', 'g'), chr(34) || chr(10), ''), '^[\x09-\x0D\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x09-\x0D\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS text FROM per)
SELECT day, sum(deliveries)::BIGINT AS rows, count(*) AS lines, (sum(deliveries) - count(*))::BIGINT AS repeats,
       count(*) FILTER (WHERE rt) AS retweets, count(DISTINCT text) FILTER (WHERE text <> '') AS distinct_texts,
       count(*) FILTER (WHERE text = '') AS empty_after_clean
FROM t GROUP BY day
