WITH first AS (
  SELECT seq, arg_min(ingest_ts, (ingest_ts, collector, line)) AS ingest_ts,
         arg_min(collector, (ingest_ts, collector, line)) AS collector,
         arg_min(line, (ingest_ts, collector, line)) AS line
  FROM raw_lines GROUP BY seq)
SELECT time_bucket(INTERVAL 1 HOUR, ingest_ts, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS hour, count(*) AS lines, count(*) FILTER (WHERE regexp_matches(line, '(^|[^\p{L}\p{N}_])RT:')) AS retweets,
       (count(*) FILTER (WHERE regexp_matches(line, '(^|[^\p{L}\p{N}_])RT:')))::DOUBLE / count(*) AS share
FROM first GROUP BY ALL
