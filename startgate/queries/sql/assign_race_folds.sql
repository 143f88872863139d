-- uses: split_races_by_time
SELECT race_id, n_starters, ((row_number() OVER (ORDER BY n_starters DESC, race_id) - 1) % 3)::INT AS fold
FROM split_races_by_time
WHERE split = 'train'
