-- uses: deduplicate_results
WITH team_days AS (
    SELECT country, discipline, date, avg(wcp) AS points FROM deduplicate_results GROUP BY ALL
), known AS (
    SELECT country, discipline, date,
           avg(points) OVER (team ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS last_10,
           avg(points) OVER (team ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS last_5,
           lag(points) OVER team AS last_1
    FROM team_days
    WINDOW team AS (PARTITION BY country, discipline ORDER BY date)
)
SELECT race_id, name, date, country, discipline,
       coalesce(last_10, 0) AS team_wcp_last_10,
       coalesce(last_5, 0) AS team_wcp_last_5,
       coalesce(last_1, 0) AS team_wcp_last_1
FROM deduplicate_results LEFT JOIN known USING (country, discipline, date)
