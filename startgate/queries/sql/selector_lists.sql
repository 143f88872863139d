-- uses: deduplicate_results
SELECT 'season' AS list_name, season::VARCHAR AS value, row_number() OVER (ORDER BY season) AS position,
       season = max(season) OVER () AS is_default
FROM deduplicate_results GROUP BY season
UNION ALL
SELECT 'athlete', name, row_number() OVER (ORDER BY name), false
FROM deduplicate_results GROUP BY name
UNION ALL
SELECT 'race', race_id, row_number() OVER (ORDER BY race_id), false
FROM deduplicate_results WHERE season >= 2024 GROUP BY race_id
