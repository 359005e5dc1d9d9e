WITH first AS (
  SELECT seq, arg_min(ingest_ts, (ingest_ts, line, collector)) AS ingest_ts,
         arg_min(collector, (ingest_ts, line, collector)) AS collector,
         arg_min(line, (ingest_ts, line, collector)) AS line
  FROM raw_lines GROUP BY seq)
SELECT seq, ingest_ts, collector, line, CAST(length(line) AS INTEGER) AS chars FROM first WHERE regexp_replace(translate(regexp_replace(replace(regexp_replace(line, '(^|[^\p{L}\p{N}_])(?:RT:)+', '\1', 'g'), '#', ''), 'http[^\x09-\x0D\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|www[^\n][^\x09-\x0D\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', '', 'g'), chr(34) || chr(10), ''), '^[\x09-\x0D\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x09-\x0D\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = ''
