WITH first AS (
  SELECT seq, arg_min(ingest_ts, (ingest_ts, collector, line)) AS ingest_ts,
         arg_min(collector, (ingest_ts, collector, line)) AS collector,
         arg_min(line, (ingest_ts, collector, line)) AS line
  FROM raw_lines GROUP BY seq),
tags AS (SELECT DISTINCT seq, time_bucket(INTERVAL 1 HOUR, ingest_ts, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS hour, lower(unnest(regexp_extract_all(line, '#([\p{L}\p{N}_]+)', 1))) AS tag FROM first)
SELECT hour, tag, count(*) AS lines FROM tags GROUP BY ALL
