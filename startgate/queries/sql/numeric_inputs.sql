-- uses: model_rows
SELECT race_id, name, split, input_name, value
FROM model_rows
UNPIVOT (value FOR input_name IN (
    age, wcp_last_10, wcp_last_5, wcp_last_1, team_wcp_last_10, team_wcp_last_5, team_wcp_last_1))
