-- uses: deduplicate_results, rank_starters_by_baselines
SELECT race_id, date,
       list(name ORDER BY predicted_rank) FILTER (predicted_rank <= 3) AS favourites,
       coalesce(list(name ORDER BY total_rank, name) FILTER (total_rank <= 3), []) AS actual_podium,
       (count(*) FILTER (predicted_rank <= 3 AND total_rank <= 3))::INT AS hits,
       count(*) FILTER (predicted_rank = 1 AND total_rank = 1) > 0 AS winner_picked
FROM deduplicate_results JOIN rank_starters_by_baselines USING (race_id, name)
WHERE baseline = 'form'
GROUP BY race_id, date
