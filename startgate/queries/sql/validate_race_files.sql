-- uses: dated_rows
SELECT source_id,
       CASE WHEN bool_or(name IS NULL) THEN 'missing_name'
            WHEN bool_or(regexp_full_match(details_competition_type,
                                           '(Men|Women)''s (Slalom|Giant Slalom|Downhill|Super G)') IS NOT TRUE)
            THEN 'unsupported_kind'
            WHEN bool_or(competition_type IS DISTINCT FROM 'Training' AND (
                regexp_full_match(bib, '[0-9]{1,9}')
                AND regexp_full_match(birthyear, '[0-9]{1,9}')
                AND regexp_full_match(coalesce(rank, ''), '[0-9]{0,9}')
                AND regexp_full_match(coalesce(start_time_1, '0'), '(?s)[0-9]{1,9}(:.*)?')
                AND race_day IS NOT NULL
                AND len(string_split(competition_location, ' (')) = 2) IS NOT TRUE)
            THEN 'malformed_value'
            ELSE 'accepted' END AS verdict,
       count(DISTINCT row_pos) AS n_rows
FROM dated_rows
GROUP BY source_id
