SELECT * FROM stored_results
