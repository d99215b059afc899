-- uses: box_score, latest_actions
-- Box-score points per game against scoreHome + scoreAway of the
-- highest-numbered action whose two scores are whole numbers (ties: later
-- list position).
SELECT b.game_id, b.box_points, f.feed_points,
       CASE WHEN f.feed_points IS NOT NULL THEN b.box_points = f.feed_points END AS match
FROM (SELECT game_id, sum(pts) AS box_points FROM box_score GROUP BY game_id) b
LEFT JOIN (
  SELECT game_id,
         first(score_home + score_away ORDER BY an DESC, pos DESC)
           FILTER (WHERE an IS NOT NULL AND score_home IS NOT NULL AND score_away IS NOT NULL)
           AS feed_points
  FROM latest_actions GROUP BY game_id
) f ON f.game_id = b.game_id
