-- uses: latest_versions
SELECT DISTINCT * EXCLUDE (landed_at), 'kept' AS origin
FROM raw_results
WHERE source_id NOT IN (SELECT source_id FROM new_results)
UNION ALL BY NAME
SELECT *, if(source_id IN (SELECT source_id FROM raw_results), 'replaced', 'added') AS origin
FROM latest_versions
