-- uses: dated_rows, validate_race_files, quarantine_race_files, clean_race_files, deduplicate_results
SELECT (SELECT count(*) FROM raw_results) AS n_raw_rows,
       (SELECT count(*) - count(DISTINCT (source_id, row_pos)) FROM raw_results) AS n_repeated,
       (SELECT count(*) FROM quarantine_race_files) AS n_quarantined,
       (SELECT count(*) FROM dated_rows JOIN validate_race_files USING (source_id)
        WHERE verdict = 'accepted' AND competition_type = 'Training') AS n_training,
       (SELECT count(*) FROM clean_race_files) - count(*) AS n_duplicates,
       count(*) AS n_results,
       count(DISTINCT race_id) AS n_races,
       count(DISTINCT name) AS n_athletes,
       count(DISTINCT season) AS n_seasons,
       max(date) AS latest_date,
       max(season) AS latest_season
FROM deduplicate_results
