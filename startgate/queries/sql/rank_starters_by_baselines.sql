-- uses: deduplicate_results, athlete_form_before_race
SELECT baseline, race_id, name, score, predicted_rank, if(predicted_rank <= 3, 1, 0) AS predicted_podium, podium
FROM (
    SELECT *, row_number() OVER (PARTITION BY baseline, race_id ORDER BY score DESC, name)::INT AS predicted_rank
    FROM (
        SELECT race_id, name, podium,
               unnest(['bib', 'last_race', 'form']) AS baseline,
               unnest([(-bib::INT)::DOUBLE, wcp_last_1, wcp_last_10]) AS score
        FROM deduplicate_results JOIN athlete_form_before_race USING (race_id, name)
    )
)
