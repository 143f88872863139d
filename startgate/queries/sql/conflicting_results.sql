-- uses: clean_race_files, deduplicate_results
SELECT c.race_id, c.name, count(*) AS n_copies, count(DISTINCT c.source_id) AS n_files,
       kept.source_id AS kept_source_id, kept.wcp AS kept_wcp, min(c.wcp) AS min_wcp, max(c.wcp) AS max_wcp,
       bool_or(c.total_rank IS DISTINCT FROM kept.total_rank) AS ranks_differ
FROM clean_race_files c JOIN deduplicate_results kept ON c.race_id = kept.race_id AND c.name = kept.name
GROUP BY c.race_id, c.name, kept.source_id, kept.wcp
HAVING count(*) > 1
