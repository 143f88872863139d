-- uses: deduplicate_results
SELECT race_id, name, date, discipline, len(points) AS n_earlier,
       coalesce(list_avg(points[:10]), 0) AS wcp_last_10,
       coalesce(list_avg(points[:5]), 0) AS wcp_last_5,
       coalesce(points[1], 0) AS wcp_last_1
FROM (
    SELECT r.race_id, r.name, r.date, r.discipline,
           coalesce(list(e.wcp ORDER BY e.date DESC, e.race_id DESC) FILTER (e.wcp IS NOT NULL), []) AS points
    FROM deduplicate_results r
    LEFT JOIN deduplicate_results e ON e.name = r.name AND e.discipline = r.discipline AND e.date < r.date
    GROUP BY r.race_id, r.name, r.date, r.discipline
)
