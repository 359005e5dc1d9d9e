WITH first AS (
  SELECT seq, arg_min(ingest_ts, (ingest_ts, collector, line)) AS ingest_ts,
         arg_min(collector, (ingest_ts, collector, line)) AS collector,
         arg_min(line, (ingest_ts, collector, line)) AS line
  FROM raw_lines GROUP BY seq),
tags AS (SELECT DISTINCT seq, lower(unnest(regexp_extract_all(line, '#([\p{L}\p{N}_]+)', 1))) AS tag FROM first)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS lines
FROM tags a JOIN tags b ON a.seq = b.seq AND a.tag < b.tag GROUP BY ALL
