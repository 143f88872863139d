-- uses: deduplicate_results
SELECT name, season, sum(wcp)::BIGINT AS wcp FROM deduplicate_results GROUP BY name, season
