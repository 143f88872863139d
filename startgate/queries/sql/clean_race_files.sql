-- uses: dated_rows, validate_race_files
SELECT source_id, row_pos,
       discipline || '_' || gender || '_' || strftime(race_day, '%Y-%m-%d') || '_' || location AS race_id,
       race_day AS date, location, gender, discipline, name, country, bib, total_time, total_rank,
       (CASE WHEN total_rank BETWEEN 1 AND 15
             THEN [100, 80, 60, 50, 45, 40, 36, 32, 29, 26, 24, 22, 20, 18, 16][total_rank]
             WHEN total_rank BETWEEN 16 AND 30 THEN 31 - total_rank
             ELSE 0 END)::INT AS wcp,
       (year(race_day) - try_cast(birthyear AS INT))::INT AS age,
       start_hour,
       month(race_day)::INT AS racemonth,
       if(total_rank <= 3, 1, 0) AS podium,
       if(country = course_setter_1_nation OR country = course_setter_2_nation, 1, 0) AS own_trainer,
       if(country = replace(split_part(competition_location, ' (', 2), ')', ''), 1, 0) AS home_race,
       if(start_hour <= 11, 1, 0) AS startmorning,
       if(start_hour BETWEEN 12 AND 16, 1, 0) AS startafternoon,
       if(month(race_day) IN (10, 11), 1, 0) AS earlyseason,
       if(month(race_day) IN (12, 1, 2), 1, 0) AS midseason,
       if(try_cast(bib AS INT) BETWEEN 1 AND 20, 1, 0) AS top20,
       if(try_cast(bib AS INT) BETWEEN 21 AND 30, 1, 0) AS top21_30,
       if(country = 'aut', 1, 0) AS aut,
       if(country = 'sui', 1, 0) AS sui,
       if(country = 'ita', 1, 0) AS ita,
       if(country = 'usa', 1, 0) AS usa,
       if(country = 'fra', 1, 0) AS fra,
       if(country = 'ger', 1, 0) AS ger,
       if(country = 'nor', 1, 0) AS nor,
       if(country = 'swe', 1, 0) AS swe,
       if(country = 'can', 1, 0) AS can,
       if(country = 'slo', 1, 0) AS slo
FROM (
    SELECT DISTINCT * EXCLUDE (landed_at),
           split_part(competition_location, ' (', 1) AS location,
           lower(split_part(details_competition_type, '''s ', 1)) AS gender,
           split_part(details_competition_type, '''s ', 2) AS discipline,
           try_cast(rank AS INT) AS total_rank,
           try_cast(split_part(coalesce(start_time_1, '0'), ':', 1) AS INT) AS start_hour
    FROM dated_rows
    WHERE competition_type IS DISTINCT FROM 'Training'
      AND source_id IN (SELECT source_id FROM validate_race_files WHERE verdict = 'accepted')
)
