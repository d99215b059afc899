-- uses: box_score, served_season, season_leaderboard
-- The default picks 1, 3, 2, 5 and 8 of the newest season's leaderboard:
-- the first four count, numbered 1 to 4 in list order, with radar axes.
SELECT p.pick, b.game_id, b.player_id, b.player_name, b.team, b.opponent,
       least(s.pts / 40.0, 1.0) AS pts_axis,
       least(s.reb / 15.0, 1.0) AS reb_axis,
       least(s.ast / 12.0, 1.0) AS ast_axis,
       least((s.stl + s.blk) / 6.0, 1.0) AS def_axis,
       s.pct_fg AS eff_axis
FROM (VALUES (1, 1), (2, 3), (3, 2), (4, 5)) AS p(pick, position)
JOIN season_leaderboard b ON b.position = p.position
JOIN served_season s ON s.game_id = b.game_id AND s.player_id = b.player_id
  AND s.player_name IS NOT DISTINCT FROM b.player_name AND s.team IS NOT DISTINCT FROM b.team
