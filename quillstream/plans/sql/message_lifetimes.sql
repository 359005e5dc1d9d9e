WITH t AS (SELECT *, regexp_replace(translate(regexp_replace(replace(regexp_replace(line, '(^|[^\p{L}\p{N}_])(?:RT:)+', '\1', 'g'), '#', ''), 'http[^\x09-\x0D\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|www[^\n][^\x09-\x0D\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', '', 'g'), chr(34) || chr(10), ''), '^[\x09-\x0D\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x09-\x0D\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS text FROM raw_lines)
SELECT text, min(ingest_ts) AS first_seen, max(ingest_ts) AS last_seen, count(DISTINCT seq) AS lines,
       count(DISTINCT collector) AS collectors
FROM t WHERE text <> '' GROUP BY text
