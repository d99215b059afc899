-- uses: box_score
-- Gold rows with serving types: game ids trimmed, player ids as text.
SELECT regexp_replace(game_id, '^\s+|\s+$', '', 'g') AS game_id,
       CAST(player_id AS VARCHAR) AS player_id,
       player_name, team, game_date, season, opponent, pts, reb, ast, stl, blk, tov,
       fga, fgm, "3pa", "3pm", fta, ftm, pct_fg, pct_3, pct_ft, plus_minus
FROM box_score
