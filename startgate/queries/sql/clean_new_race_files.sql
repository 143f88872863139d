-- uses: clean_race_files
SELECT * FROM clean_race_files WHERE source_id NOT IN (SELECT source_id FROM done_files)
