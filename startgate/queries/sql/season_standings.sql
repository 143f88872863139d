-- uses: deduplicate_results
SELECT season, gender, name, count(*) AS starts, count(*) FILTER (total_rank = 1) AS wins,
       sum(podium)::BIGINT AS podiums, sum(r.wcp)::BIGINT AS wcp,
       row_number() OVER (PARTITION BY season, gender ORDER BY sum(r.wcp) DESC, name)::INT AS position
FROM deduplicate_results r
GROUP BY season, gender, name
