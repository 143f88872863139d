-- uses: deduplicate_results
SELECT race_id, name, country,
       if(lower(country) = 'aut' AND strlen(country) = 3, 1, 0) AS aut,
       if(lower(country) = 'sui' AND strlen(country) = 3, 1, 0) AS sui,
       if(lower(country) = 'ita' AND strlen(country) = 3, 1, 0) AS ita,
       if(lower(country) = 'usa' AND strlen(country) = 3, 1, 0) AS usa,
       if(lower(country) = 'fra' AND strlen(country) = 3, 1, 0) AS fra,
       if(lower(country) = 'ger' AND strlen(country) = 3, 1, 0) AS ger,
       if(lower(country) = 'nor' AND strlen(country) = 3, 1, 0) AS nor,
       if(lower(country) = 'swe' AND strlen(country) = 3, 1, 0) AS swe,
       if(lower(country) = 'can' AND strlen(country) = 3, 1, 0) AS can,
       if(lower(country) = 'slo' AND strlen(country) = 3, 1, 0) AS slo,
       coalesce(country <> lower(country) AND strlen(country) = 3 AND lower(country) IN
           ('aut', 'sui', 'ita', 'usa', 'fra', 'ger', 'nor', 'swe', 'can', 'slo'), false) AS missed_by_exact
FROM deduplicate_results
