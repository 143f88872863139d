-- uses: deduplicate_results
SELECT * EXCLUDE (season),
       avg(wcp) OVER (athlete ROWS 9 PRECEDING) AS wcp_last_10,
       avg(wcp) OVER (athlete ROWS 4 PRECEDING) AS wcp_last_5,
       lag(wcp, 1, 0) OVER athlete AS wcp_last_1,
       if(country IS NULL, NULL, avg(wcp) OVER (team ROWS 9 PRECEDING)) AS team_wcp_last_10,
       if(country IS NULL, NULL, avg(wcp) OVER (team ROWS 4 PRECEDING)) AS team_wcp_last_5,
       if(country IS NULL, 0, lag(wcp, 1, 0) OVER team) AS team_wcp_last_1
FROM deduplicate_results
WINDOW athlete AS (PARTITION BY name, discipline ORDER BY date, race_id),
       team AS (PARTITION BY country, discipline ORDER BY name, date, race_id)
