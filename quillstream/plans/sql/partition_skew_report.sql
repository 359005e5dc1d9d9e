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
v AS (SELECT "partition", count(*) AS valid, count(DISTINCT tweet_hash) AS hashes FROM valid GROUP BY ALL),
a AS (SELECT "partition", count(*) AS records, min("offset") AS min_offset, max("offset") AS max_offset,
             min("timestamp") AS first_ts, max("timestamp") AS last_ts FROM topic_records GROUP BY ALL)
SELECT a."partition", records, coalesce(valid, 0) AS valid, records - coalesce(valid, 0) AS invalid,
       coalesce(hashes, 0) AS hashes, min_offset, max_offset, first_ts, last_ts
FROM a LEFT JOIN v USING ("partition")
