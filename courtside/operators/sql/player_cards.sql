-- uses: box_score
-- Card fields per gold row; the headshot link fills the default template.
SELECT game_id, player_id, player_name, team,
       coalesce(team, '') || ' vs ' || coalesce(opponent, '') AS caption,
       'https://cdn.nba.com/headshots/nba/latest/1040x760/' || CAST(player_id AS VARCHAR) || '.png'
         AS headshot_url,
       pts, ast, reb,
       printf('%.2f', pct_fg) AS fg_text
FROM box_score
