SELECT * FROM window_results
QUALIFY row_number() OVER (PARTITION BY hash ORDER BY window_end DESC, batch_id DESC, len(content) DESC NULLS LAST) = 1
