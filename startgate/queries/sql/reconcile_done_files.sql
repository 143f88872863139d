SELECT source_id,
       CASE WHEN max(landed_at) IS NULL THEN 'gone'
            WHEN max(done_at) IS NULL THEN 'pending'
            WHEN max(landed_at) > max(done_at) THEN 'rewritten'
            ELSE 'done' END AS status,
       bool_or(place = 'store') AS in_store,
       bool_or(place = 'delivery') AS in_delivery,
       count(DISTINCT done_at) AS n_marks
FROM (
    SELECT source_id, landed_at, 'store' AS place FROM raw_results
    UNION ALL BY NAME SELECT source_id, landed_at, 'delivery' AS place FROM new_results
    UNION ALL BY NAME SELECT source_id, done_at, 'log' AS place FROM done_files
)
GROUP BY source_id
