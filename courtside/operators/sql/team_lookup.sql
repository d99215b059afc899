-- Home and away team names and tricodes per game, from each game's earliest
-- boxscore fetch whose body is a JSON object (ties: smaller body).
WITH objects AS (
    SELECT game_id, raw_content, ingested_at
    FROM boxscore_docs
    WHERE json_valid(raw_content) AND json_type(raw_content) = 'OBJECT'
), firsts AS (
    SELECT game_id, raw_content,
           row_number() OVER (PARTITION BY game_id ORDER BY ingested_at, raw_content) AS rn
    FROM objects
), names AS (
    SELECT game_id,
           regexp_replace(coalesce(json_extract_string(raw_content, '$.game.homeTeam.teamCity'), '')
                          || ' ' || coalesce(json_extract_string(raw_content, '$.game.homeTeam.teamName'), ''),
                          '^\s+|\s+$', '', 'g') AS home,
           regexp_replace(coalesce(json_extract_string(raw_content, '$.game.awayTeam.teamCity'), '')
                          || ' ' || coalesce(json_extract_string(raw_content, '$.game.awayTeam.teamName'), ''),
                          '^\s+|\s+$', '', 'g') AS away,
           json_extract_string(raw_content, '$.game.homeTeam.teamTricode') AS home_tri,
           json_extract_string(raw_content, '$.game.awayTeam.teamTricode') AS away_tri
    FROM firsts WHERE rn = 1
)
SELECT game_id,
       CASE WHEN home = '' THEN 'Local' ELSE home END AS home_name,
       CASE WHEN away = '' THEN 'Visitante' ELSE away END AS away_name,
       coalesce(home_tri, 'HOME') AS home_tricode,
       coalesce(away_tri, 'AWAY') AS away_tricode
FROM names
