SELECT 'stored' AS delivery, * EXCLUDE (landed_at) FROM raw_results
UNION ALL BY NAME
SELECT 'new' AS delivery, * EXCLUDE (landed_at) FROM new_results
