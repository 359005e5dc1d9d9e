SELECT DISTINCT * FROM window_results
