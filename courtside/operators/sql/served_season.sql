-- uses: box_score
-- Gold rows of the season a dashboard opens on (the newest), with that
-- season's latest game date.
SELECT *, max(game_date) OVER () AS latest_day
FROM box_score
WHERE season = (SELECT max(season) FROM box_score WHERE season IS NOT NULL)
