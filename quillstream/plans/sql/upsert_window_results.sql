WITH inc AS (
  SELECT hash, content, "timestamp", total_cases_count, total_deaths_count, total_recovered_count, new_cases_count,
         new_deaths_count, new_recovered_count, active_cases_count, critical_cases_count
  FROM window_results
  QUALIFY row_number() OVER (PARTITION BY hash ORDER BY window_end DESC, batch_id DESC, len(content) DESC NULLS LAST) = 1)
SELECT * FROM inc
UNION ALL
SELECT * FROM stored_results WHERE hash NOT IN (SELECT hash FROM inc)
