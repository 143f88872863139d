-- uses: validate_race_files
SELECT DISTINCT r.* EXCLUDE (landed_at), v.verdict AS reason
FROM raw_results r JOIN validate_race_files v ON r.source_id = v.source_id
WHERE v.verdict <> 'accepted'
