-- uses: box_score, served_season
-- Player games of the newest season's latest game day ranked by points.
SELECT row_number() OVER (ORDER BY pts DESC NULLS LAST, game_id NULLS FIRST,
                          player_id NULLS FIRST, player_name NULLS FIRST,
                          team NULLS FIRST) AS position,
       game_id, player_id, player_name, team, opponent, pts, reb, ast, pct_fg, game_date
FROM served_season WHERE game_date = latest_day
