-- uses: deduplicate_results
SELECT race_id, name, total_rank, cs[1] AS total_cs, cs[2] AS run_1_cs, cs[3] AS run_2_cs,
       ranked_cs - min(ranked_cs) OVER (PARTITION BY race_id) AS gap_cs,
       gap_cs / (ranked_cs - gap_cs) AS gap_share,
       if(cs[2] IS NULL, NULL, rank() OVER (PARTITION BY race_id ORDER BY cs[2] NULLS LAST))::INT AS run_1_rank,
       run_1_rank - total_rank AS places_gained
FROM (
    SELECT *, if(total_rank IS NULL, NULL, cs[1]) AS ranked_cs
    FROM (
        SELECT race_id, name, total_rank, [
            if(regexp_full_match(t, '[0-9]{1,3}(:[0-5][0-9])?\.[0-9]{2}'), nullif(
                6000 * coalesce(try_cast(split(t, ':')[-2] AS INT), 0)
                + try_cast(replace(split(t, ':')[-1], '.', '') AS INT), 0
            ), NULL)
            FOR t IN [total_time, run_1_time, run_2_time]
        ] AS cs
        FROM deduplicate_results
        JOIN (SELECT DISTINCT source_id, row_pos, run_1_time, run_2_time FROM raw_results) USING (source_id, row_pos)
    )
)
