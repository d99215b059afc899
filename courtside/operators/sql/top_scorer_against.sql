-- uses: box_score
-- Rows of the newest season whose points equal that season's best.
WITH season_rows AS (
  SELECT * FROM box_score
  WHERE season = (SELECT max(season) FROM box_score WHERE season IS NOT NULL)
)
SELECT game_id, player_id, player_name, team, opponent, game_date, pts
FROM season_rows WHERE pts = (SELECT max(pts) FROM season_rows)
