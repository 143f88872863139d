-- uses: clean_race_files
SELECT *, (year(date) - if(month(date) >= 10, 0, 1))::INT AS season
FROM clean_race_files
QUALIFY row_number() OVER (PARTITION BY race_id, name ORDER BY source_id, row_pos) = 1
