-- uses: latest_actions
-- Lead changes, ties, largest leads and longest run. A run's points are what
-- its side gained since the last action on which the other side gained.
WITH scored AS (
  SELECT game_id, row_number() OVER o AS n, score_home - score_away AS lead,
         greatest(score_home - lag(score_home, 1, 0) OVER o, 0) AS gain_home,
         greatest(score_away - lag(score_away, 1, 0) OVER o, 0) AS gain_away
  FROM latest_actions WHERE score_home IS NOT NULL AND score_away IS NOT NULL
  WINDOW o AS (PARTITION BY game_id ORDER BY coalesce(an, 0), pos)
),
leads AS (
  SELECT game_id, count(*) FILTER (WHERE sign(lead) = -sign(led)) AS lead_changes FROM (
    SELECT game_id, lead, lag(lead) OVER (PARTITION BY game_id ORDER BY n) AS led FROM scored WHERE lead <> 0)
  GROUP BY game_id
),
sides AS (
  SELECT game_id, n, 'home' AS side, gain_home AS gain, gain_away AS other FROM scored
  UNION ALL SELECT game_id, n, 'away', gain_away, gain_home FROM scored
),
runs AS (
  SELECT game_id, side, min(n) FILTER (WHERE gain > 0 AND other = 0) AS began,
         sum(gain) FILTER (WHERE other = 0) AS points
  FROM (SELECT *, count(*) FILTER (WHERE other > 0) OVER (PARTITION BY game_id, side ORDER BY n) AS part FROM sides)
  GROUP BY game_id, side, part
),
longest AS (
  SELECT game_id, first(points ORDER BY points DESC, began) AS run_points, first(side ORDER BY points DESC, began) AS run_side
  FROM runs WHERE points > 0 GROUP BY game_id
),
totals AS (
  SELECT game_id, greatest(max(lead), 0) AS home_lead, greatest(max(-lead), 0) AS away_lead,
         count(*) FILTER (WHERE lead = 0 AND led <> 0) AS ties
  FROM (SELECT *, lag(lead, 1, 0) OVER (PARTITION BY game_id ORDER BY n) AS led FROM scored)
  GROUP BY game_id
)
SELECT game_id, coalesce(lead_changes, 0) AS lead_changes, ties, home_lead, away_lead,
       coalesce(run_points, 0) AS run_points, run_side
FROM totals LEFT JOIN leads USING (game_id) LEFT JOIN longest USING (game_id)
