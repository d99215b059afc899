-- uses: box_score, served_season
-- The newest season with no day chosen: its latest game date, its gold row
-- count and its game count.
SELECT (SELECT max(season) FROM box_score WHERE season IS NOT NULL) AS season,
       max(game_date) AS latest_game_date,
       count(*) AS selected_rows,
       count(DISTINCT game_id) AS selected_games
FROM served_season
