-- uses: deduplicate_results
SELECT season, country, sum(points)::BIGINT AS wcp, sum(steps)::BIGINT AS podiums, count(*) AS n_athletes,
       first(name ORDER BY points DESC, name) AS top_athlete,
       row_number() OVER (PARTITION BY season ORDER BY sum(points) DESC, country)::INT AS position
FROM (SELECT season, country, name, sum(wcp) AS points, sum(podium) AS steps FROM deduplicate_results GROUP BY ALL)
WHERE country IS NOT NULL
GROUP BY season, country
