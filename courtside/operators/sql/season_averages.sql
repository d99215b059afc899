-- uses: box_score
-- Season averages per player. Several rows of a player in one game add up,
-- but for assists, which each of them repeats.
WITH games AS (
  SELECT season, player_id, game_id, max(game_date) AS game_date, max(ast) AS ast, sum(pts) AS pts, sum(reb) AS reb,
         sum(fga) AS fga, sum(fgm) AS fgm, sum("3pa") AS a3, sum("3pm") AS m3, sum(fta) AS fta, sum(ftm) AS ftm,
         first({'name': player_name, 'team': team} ORDER BY player_name NULLS LAST, team NULLS LAST) AS who
  FROM box_score GROUP BY ALL
)
SELECT season, player_id,
       first(who.name ORDER BY game_date DESC NULLS LAST, game_id DESC) AS player_name,
       first(who.team ORDER BY game_date DESC NULLS LAST, game_id DESC) AS team,
       count(*) AS games, sum(pts) / count(*) AS pts_avg, sum(reb) / count(*) AS reb_avg, sum(ast) / count(*) AS ast_avg,
       coalesce(sum(fgm) / nullif(sum(fga), 0), 0) AS pct_fg,
       coalesce(sum(m3) / nullif(sum(a3), 0), 0) AS pct_3,
       coalesce(sum(ftm) / nullif(sum(fta), 0), 0) AS pct_ft
FROM games GROUP BY season, player_id
