SELECT DISTINCT * EXCLUDE (landed_at, course_setter_3, course_setter_3_nation, number_of_gates_3, start_time_3)
FROM new_results
QUALIFY landed_at = max(landed_at) OVER (PARTITION BY source_id)
