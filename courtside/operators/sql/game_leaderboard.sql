-- uses: box_score, served_season, game_list
-- Box score of the first game of the newest season's game list, ranked by
-- points, without the opponent.
SELECT row_number() OVER (ORDER BY pts DESC NULLS LAST, game_id NULLS FIRST,
                          player_id NULLS FIRST, player_name NULLS FIRST,
                          team NULLS FIRST) AS position,
       game_id, player_id, player_name, team, pts, reb, ast, pct_fg, game_date
FROM served_season
WHERE game_id = (SELECT game_id FROM game_list WHERE position = 1)
