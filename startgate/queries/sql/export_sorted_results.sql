-- uses: deduplicate_results
SELECT row_number() OVER (ORDER BY date DESC, race_id, total_rank NULLS LAST, name) AS position,
       date, race_id, total_rank, name, country, total_time, wcp
FROM deduplicate_results
