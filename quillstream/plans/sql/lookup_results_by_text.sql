WITH asked AS (
    SELECT DISTINCT text
    FROM (SELECT unnest(content) AS text FROM window_results
          WHERE batch_id = (SELECT max(batch_id) FROM window_results))
    WHERE text IS NOT NULL
), held AS (
    SELECT text, hash, count(*) AS copies
    FROM (SELECT hash, unnest(content) AS text FROM stored_results)
    GROUP BY text, hash
)
SELECT a.text, h.hash, CAST(coalesce(h.copies, 0) AS INTEGER) AS copies, s.timestamp,
       s.total_cases_count, s.total_deaths_count, s.total_recovered_count, s.new_cases_count,
       s.new_deaths_count, s.new_recovered_count, s.active_cases_count, s.critical_cases_count
FROM asked a
LEFT JOIN held h ON h.text = a.text
LEFT JOIN stored_results s ON s.hash = h.hash
