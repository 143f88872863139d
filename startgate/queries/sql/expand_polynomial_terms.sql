-- uses: encode_design_matrix
WITH vectors AS (
    SELECT [z_age, z_wcp_last_10, z_wcp_last_5, z_wcp_last_1, z_team_wcp_last_10, z_team_wcp_last_5,
            z_team_wcp_last_1] || indicators::DOUBLE[] AS x
    FROM encode_design_matrix
    WHERE split = 'train'
), cells AS (
    SELECT row_no, unnest(range(1, len(x) + 1))::INT AS i, unnest(x) AS value
    FROM (SELECT row_number() OVER (ORDER BY x) AS row_no, x FROM vectors)
), terms AS (
    SELECT i, 0 AS j, value FROM cells
    UNION ALL
    SELECT a.i, b.i, a.value * b.value FROM cells a JOIN cells b ON a.row_no = b.row_no AND a.i <= b.i
)
SELECT i, j, min(value) AS min_value, max(value) AS max_value, avg(abs(value)) AS mean_abs
FROM terms
GROUP BY i, j
