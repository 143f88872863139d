-- uses: deduplicate_results
SELECT season, gender, discipline, (row_number() OVER board)::INT AS position, name, wcp,
       first_value(wcp) OVER board - wcp AS behind
FROM (SELECT season, gender, discipline, name, sum(wcp)::BIGINT AS wcp FROM deduplicate_results GROUP BY ALL)
WINDOW board AS (PARTITION BY season, gender, discipline ORDER BY wcp DESC, name)
QUALIFY position <= 10
