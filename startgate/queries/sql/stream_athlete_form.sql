-- uses: deduplicate_results
SELECT name, discipline, count(*) AS starts, max(date) AS last_date,
       max(race_id) FILTER (back = 1) AS last_race_id, max(wcp) FILTER (back = 1) AS last_wcp,
       avg(wcp) FILTER (back <= 10) AS form_10, avg(wcp) FILTER (back <= 5) AS form_5
FROM (
    SELECT *, row_number() OVER (PARTITION BY name, discipline ORDER BY date DESC, race_id DESC) AS back
    FROM deduplicate_results
)
GROUP BY name, discipline
