-- uses: build_feature_table, split_races_by_time
SELECT race_id, name, split, podium, age, wcp_last_10, wcp_last_5, wcp_last_1,
       coalesce(team_wcp_last_10, 0) AS team_wcp_last_10, coalesce(team_wcp_last_5, 0) AS team_wcp_last_5,
       team_wcp_last_1, gender, discipline,
       own_trainer, home_race, startmorning, startafternoon, earlyseason, midseason, top20, top21_30,
       aut, sui, ita, usa, fra, ger, nor, swe, can, slo
FROM build_feature_table JOIN split_races_by_time USING (race_id)
