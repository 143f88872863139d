-- uses: season_leaderboards
SELECT * FROM season_leaderboards
