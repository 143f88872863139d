-- uses: season_standings
SELECT season, gender, position, name, wcp FROM season_standings WHERE position <= 10
