WITH rec AS (
  SELECT "partition", "offset", "timestamp", value, try(decode(value)) AS txt FROM topic_records),
obj AS (
  SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) AND json_type(txt::JSON) = 'OBJECT' THEN txt::JSON END AS j FROM rec),
dec AS (
  SELECT "partition", "offset", "timestamp", value, txt, j,
         json_extract_string(j, '$.tweet_hash') AS tweet_hash,
         json_extract_string(j, '$.tweet') AS tweet,
         json_extract_string(j, '$.event_time') AS event_time
  FROM obj),
valid AS (
  SELECT *, (event_time || '+00')::TIMESTAMPTZ AS event_ts FROM dec
  WHERE j IS NOT NULL AND tweet_hash IS NOT NULL
    AND regexp_full_match(event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?')
    AND try_cast(event_time AS TIMESTAMP) IS NOT NULL),
l AS (SELECT "partition", time_bucket(INTERVAL 1 HOUR, "timestamp", TIMESTAMPTZ '1970-01-01 00:00:00+00') AS hour,
             (epoch_us("timestamp") - epoch_us(event_ts)) / 1e6 AS lag FROM valid)
SELECT "partition", hour, count(*) AS records, avg(lag) AS mean_lag_s, max(lag) AS max_lag_s, min(lag) AS min_lag_s
FROM l GROUP BY ALL
