-- uses: box_score, game_catalog
-- Backfill of every season in the game logs: box-score rows of the catalog's
-- games, each labelled with its catalog season.
SELECT b.game_id, b.player_id, b.player_name, b.team, b.game_date, c.season, b.opponent,
       b.pts, b.reb, b.ast, b.stl, b.blk, b.tov, b.fga, b.fgm, b."3pa", b."3pm", b.fta, b.ftm,
       b.pct_fg, b.pct_3, b.pct_ft, b.plus_minus
FROM box_score b
JOIN game_catalog c ON c.game_id = b.game_id
