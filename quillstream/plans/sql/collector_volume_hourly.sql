SELECT collector, time_bucket(INTERVAL 1 HOUR, ingest_ts, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS hour, count(*) AS rows, count(DISTINCT seq) AS lines,
       count(*) - count(DISTINCT seq) AS repeats
FROM raw_lines GROUP BY ALL
