-- uses: box_score, served_season
-- Games of the newest season, each labelled from its row with the smallest
-- (game_date, team, opponent), newest first.
WITH firsts AS (
  SELECT game_id,
         first(game_date ORDER BY game_date NULLS FIRST, team NULLS FIRST, opponent NULLS FIRST) AS game_date,
         first(team ORDER BY game_date NULLS FIRST, team NULLS FIRST, opponent NULLS FIRST) AS team,
         first(opponent ORDER BY game_date NULLS FIRST, team NULLS FIRST, opponent NULLS FIRST) AS opponent
  FROM served_season GROUP BY game_id
)
SELECT game_id, game_date,
       CASE WHEN team IS NOT NULL AND opponent IS NOT NULL
            THEN least(team, opponent) || ' vs ' || greatest(team, opponent)
                 || ' (' || strftime(game_date, '%d/%m') || ')' END AS label,
       row_number() OVER (ORDER BY game_date DESC NULLS LAST, team DESC NULLS LAST,
                                   game_id ASC NULLS FIRST) AS position
FROM firsts
