WITH first AS (
  SELECT seq, arg_min(ingest_ts, (ingest_ts, collector, line)) AS ingest_ts,
         arg_min(collector, (ingest_ts, collector, line)) AS collector,
         arg_min(line, (ingest_ts, collector, line)) AS line
  FROM raw_lines GROUP BY seq),
l AS (SELECT seq, unnest(regexp_extract_all(line, '(?:https?://|www[.])[^\x09-\x0D\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS u FROM first),
h AS (SELECT seq, lower(regexp_extract(regexp_replace(u, '^https?://', ''), '^[^/?#:]*')) AS host FROM l)
SELECT host, count(*) AS links, count(DISTINCT seq) AS lines FROM h GROUP BY host
