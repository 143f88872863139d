-- uses: deduplicate_results
SELECT race_id, name, date, country, total_rank, 4 - total_rank AS bar_height,
       row_number() OVER (PARTITION BY race_id ORDER BY total_rank, name)::INT AS display_order
FROM deduplicate_results
WHERE total_rank <= 3
