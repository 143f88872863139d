-- uses: build_feature_table
SELECT race_id, name, source_id, date, country, total_rank, wcp,
       wcp_last_10, wcp_last_5, wcp_last_1, team_wcp_last_10, team_wcp_last_5, team_wcp_last_1
FROM build_feature_table
