-- uses: deduplicate_results
WITH r AS (SELECT race_id, name, season, gender, date, total_rank, wcp FROM deduplicate_results)
SELECT 'season_gender' AS selection, * FROM r WHERE gender = 'women' AND season = (SELECT max(season) FROM r)
UNION ALL
SELECT 'athlete', * FROM r WHERE name = (SELECT name FROM r GROUP BY name ORDER BY sum(wcp) DESC, name LIMIT 1)
UNION ALL
SELECT 'race', * FROM r WHERE race_id = (SELECT race_id FROM r ORDER BY date DESC, race_id LIMIT 1)
