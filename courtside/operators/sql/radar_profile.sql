-- uses: box_score
-- Radar axes per gold row, each capped at one: points over 40, rebounds over
-- 15, assists over 12, steals plus blocks over 6, and the field-goal rate.
SELECT game_id, player_id, player_name, team,
       least(pts / 40.0, 1.0) AS pts_axis,
       least(reb / 15.0, 1.0) AS reb_axis,
       least(ast / 12.0, 1.0) AS ast_axis,
       least((stl + blk) / 6.0, 1.0) AS def_axis,
       pct_fg AS eff_axis,
       stl + blk AS def_abs,
       printf('%.1f', pct_fg * 100) || '%' AS eff_text
FROM box_score
