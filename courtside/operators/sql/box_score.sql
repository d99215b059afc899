-- uses: latest_actions
-- Gold box score: one row per (game, player id, player name, team) from each
-- game's latest usable play-by-play fetch.
WITH acts AS (SELECT * FROM latest_actions),
game_facts AS (
  SELECT game_id,
         first(local_day ORDER BY an, local_day NULLS FIRST) FILTER (WHERE an IS NOT NULL) AS game_date,
         any_value(season) AS season,
         list_sort(list_distinct(list(teamtricode) FILTER (WHERE teamtricode <> ''))) AS teams
  FROM acts GROUP BY game_id
),
assists AS (
  SELECT game_id, ast_id AS pid, count(*) AS ast FROM acts WHERE ast_id <> 0 GROUP BY ALL
),
players AS (
  SELECT game_id, pid, playername, teamtricode,
         sum(CASE WHEN made AND t LIKE '%3pt%' THEN 3 WHEN made AND t LIKE '%2pt%' THEN 2
                  WHEN made AND t LIKE '%free%' THEN 1 ELSE 0 END) AS pts,
         count(an) FILTER (WHERE t LIKE '%rebound%') AS reb,
         count(an) FILTER (WHERE t LIKE '%pt%') AS fga,
         count(an) FILTER (WHERE t LIKE '%pt%' AND made) AS fgm,
         count(an) FILTER (WHERE t LIKE '%3pt%') AS "3pa",
         count(an) FILTER (WHERE t LIKE '%3pt%' AND made) AS "3pm",
         count(an) FILTER (WHERE t LIKE '%free%') AS fta,
         count(an) FILTER (WHERE t LIKE '%free%' AND made) AS ftm,
         coalesce(sum(tov_total), 0) AS tov,
         count(an) FILTER (WHERE stl_id IS NOT NULL) AS stl,
         count(an) FILTER (WHERE blk_id IS NOT NULL) AS blk
  FROM acts WHERE pid IS NOT NULL AND pid <> 0
  GROUP BY game_id, pid, playername, teamtricode
)
SELECT p.game_id, p.pid AS player_id, p.playername AS player_name, p.teamtricode AS team,
       g.game_date, g.season,
       CASE WHEN len(g.teams) < 2 THEN 'Unknown'
            ELSE list_filter(g.teams, lambda x: p.teamtricode IS NULL OR x <> p.teamtricode)[1] END
         AS opponent,
       p.pts, p.reb, coalesce(a.ast, 0) AS ast, p.stl, p.blk, p.tov,
       p.fga, p.fgm, p."3pa", p."3pm", p.fta, p.ftm,
       CASE WHEN p.fga > 0 THEN p.fgm / p.fga ELSE 0.0 END AS pct_fg,
       CASE WHEN p."3pa" > 0 THEN p."3pm" / p."3pa" ELSE 0.0 END AS pct_3,
       CASE WHEN p.fta > 0 THEN p.ftm / p.fta ELSE 0.0 END AS pct_ft,
       0 AS plus_minus
FROM players p
JOIN game_facts g ON g.game_id = p.game_id AND len(g.teams) > 0
LEFT JOIN assists a ON a.game_id = p.game_id AND a.pid = p.pid
