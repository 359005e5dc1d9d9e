WITH first AS (
  SELECT seq, arg_min(ingest_ts, (ingest_ts, collector, line)) AS ingest_ts,
         arg_min(collector, (ingest_ts, collector, line)) AS collector,
         arg_min(line, (ingest_ts, collector, line)) AS line
  FROM raw_lines GROUP BY seq)
SELECT seq, ingest_ts, collector, line FROM first
