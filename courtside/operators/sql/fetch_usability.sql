-- Every play-by-play fetch with its game.actions list (keys matched ignoring
-- case) and whether it is usable: a JSON object whose actions list is
-- non-empty.
WITH docs AS (
  SELECT game_id, season, raw_content, ingested_at,
         CASE WHEN json_valid(raw_content) AND json_type(raw_content) = 'OBJECT'
              THEN raw_content::JSON END AS doc
  FROM pbp_docs
),
games AS (
  SELECT *, json_extract(doc, list_filter(json_keys(doc), lambda k: lower(k) = 'game')[1]) AS game
  FROM docs
),
lists AS (
  SELECT *, CASE WHEN json_type(game) = 'OBJECT'
                 THEN json_extract(game, list_filter(json_keys(game), lambda k: lower(k) = 'actions')[1])
            END AS actions
  FROM games
)
SELECT game_id, season, raw_content, ingested_at, actions,
       coalesce(json_type(actions) = 'ARRAY' AND json_array_length(actions) > 0, false) AS usable
FROM lists
