-- uses: rank_starters_by_baselines, split_races_by_time
SELECT *, (tp + tn) / (tp + fp + fn + tn) AS accuracy,
       coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
       coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
       coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
FROM (
    SELECT baseline, split,
           count(*) FILTER (podium = 1 AND predicted_podium = 1) AS tp,
           count(*) FILTER (podium = 0 AND predicted_podium = 1) AS fp,
           count(*) FILTER (podium = 1 AND predicted_podium = 0) AS fn,
           count(*) FILTER (podium = 0 AND predicted_podium = 0) AS tn
    FROM rank_starters_by_baselines JOIN split_races_by_time USING (race_id)
    GROUP BY baseline, split
)
