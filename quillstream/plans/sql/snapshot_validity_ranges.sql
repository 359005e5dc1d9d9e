WITH v AS (
  SELECT fetch_id, fetched_at FROM stat_snapshots
  WHERE http_status = 200 AND json_valid(payload) AND json_type(payload::JSON) = 'ARRAY'
    AND json_array_length(payload::JSON) > 0)
SELECT fetch_id, fetched_at AS valid_from, lead(fetched_at) OVER (ORDER BY fetched_at, fetch_id) AS valid_until FROM v
