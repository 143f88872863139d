-- uses: latest_versions
WITH contents AS (
    SELECT * EXCLUDE (is_new), bool_or(is_new) AS in_new, bool_or(NOT is_new) AS in_old
    FROM (SELECT *, true AS is_new FROM latest_versions
          UNION ALL BY NAME SELECT * EXCLUDE (length, landed_at), false AS is_new FROM raw_results)
    GROUP BY ALL
), lines AS (
    SELECT source_id, bool_or(in_new) AS in_new, bool_or(in_old) AS in_old, count(*) > 1 AS differs
    FROM contents
    GROUP BY source_id, row_pos
)
SELECT source_id,
       CASE WHEN NOT bool_or(in_old) THEN 'new'
            WHEN bool_and(in_old AND in_new AND NOT differs) THEN 'unchanged'
            ELSE 'changed' END AS status,
       n_versions,
       count(*) FILTER (NOT in_old) AS n_added,
       count(*) FILTER (NOT in_new) AS n_removed,
       count(*) FILTER (differs) AS n_changed
FROM lines
JOIN (SELECT source_id, count(DISTINCT landed_at) AS n_versions FROM new_results GROUP BY source_id) USING (source_id)
GROUP BY source_id, n_versions
