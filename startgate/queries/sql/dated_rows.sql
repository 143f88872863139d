SELECT DISTINCT *,
       CASE WHEN regexp_full_match(date, '(?i)(January|February|March|April|May|June|July|August|September|'
                                         || 'October|November|December) [0-9]{1,2}, [0-9]{4}')
                 AND date NOT LIKE '%0000'
            THEN try_strptime(date, '%B %d, %Y')::DATE END AS race_day
FROM raw_results
