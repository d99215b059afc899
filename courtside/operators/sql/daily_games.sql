-- uses: box_score, recent_final_games
-- Daily load on the default run date (the day after the newest final game):
-- box-score rows of the games final one to three days before it, labelled
-- with the run date's season (seasons start in July).
WITH run AS (
  SELECT max(game_date) + 1 AS as_of FROM recent_final_games
),
label AS (
  SELECT year(as_of) - CASE WHEN month(as_of) < 7 THEN 1 ELSE 0 END AS y FROM run
)
SELECT b.game_id, b.player_id, b.player_name, b.team, b.game_date,
       CAST(l.y AS VARCHAR) || '-' || lpad(CAST((l.y + 1) % 100 AS VARCHAR), 2, '0') AS season,
       b.opponent, b.pts, b.reb, b.ast, b.stl, b.blk, b.tov, b.fga, b.fgm, b."3pa", b."3pm",
       b.fta, b.ftm, b.pct_fg, b.pct_3, b.pct_ft, b.plus_minus
FROM box_score b, label l
WHERE b.game_id IN (SELECT game_id FROM recent_final_games)
