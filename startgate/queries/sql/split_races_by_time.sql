-- uses: deduplicate_results
SELECT race_id, date, row_number() OVER in_time AS race_no, count(*) AS n_starters,
       if(row_number() OVER in_time <= (9 * count(*) OVER ()) // 10, 'train', 'holdout') AS split
FROM deduplicate_results
GROUP BY race_id, date
WINDOW in_time AS (ORDER BY date, race_id)
