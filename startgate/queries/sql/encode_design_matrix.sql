-- uses: model_rows, numeric_inputs, fit_input_scaling
WITH standardised AS (
    SELECT race_id, name, map(list(input_name), list((value - train_mean) / scale)) AS z
    FROM numeric_inputs JOIN fit_input_scaling USING (input_name)
    GROUP BY race_id, name
), with_categories AS (
    SELECT *,
           (SELECT list_sort(list(DISTINCT gender)) FROM model_rows WHERE split = 'train') AS genders,
           (SELECT list_sort(list(DISTINCT discipline)) FROM model_rows WHERE split = 'train') AS disciplines
    FROM model_rows
)
SELECT race_id, name, split, podium,
       z['age'] AS z_age,
       z['wcp_last_10'] AS z_wcp_last_10,
       z['wcp_last_5'] AS z_wcp_last_5,
       z['wcp_last_1'] AS z_wcp_last_1,
       z['team_wcp_last_10'] AS z_team_wcp_last_10,
       z['team_wcp_last_5'] AS z_team_wcp_last_5,
       z['team_wcp_last_1'] AS z_team_wcp_last_1,
       [if(known = gender, 1, 0) FOR known IN genders]
       || [if(known = discipline, 1, 0) FOR known IN disciplines]
       || [own_trainer, home_race, startmorning, startafternoon, earlyseason, midseason, top20, top21_30,
           aut, sui, ita, usa, fra, ger, nor, swe, can, slo] AS indicators
FROM with_categories JOIN standardised USING (race_id, name)
