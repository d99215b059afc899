-- uses: box_score, served_season, season_leaderboard
-- The dashboard's opening selection (newest season, no day, no game, no
-- name pattern) is the season leaderboard.
SELECT * FROM season_leaderboard
