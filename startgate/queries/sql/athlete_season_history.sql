-- uses: athlete_season_points
SELECT name, season::INT AS season, coalesce(p.wcp, 0) AS wcp, p.wcp IS NOT NULL AS raced
FROM (SELECT name, unnest(range(2015, 2025)) AS season FROM (SELECT DISTINCT name FROM athlete_season_points))
LEFT JOIN athlete_season_points p USING (name, season)
