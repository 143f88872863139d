-- uses: upsert_raw_races
SELECT * EXCLUDE (origin) FROM upsert_raw_races
