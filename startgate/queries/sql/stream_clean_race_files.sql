-- uses: clean_race_files
SELECT * FROM clean_race_files
