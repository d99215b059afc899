-- uses: fetch_usability
-- One row per action object of each game's latest usable fetch (ties on
-- ingested_at: larger raw_content), with the fields the box score and the
-- score check read. Keys match ignoring case (first spelling wins); numbers
-- may arrive as text.
WITH latest AS (
  SELECT game_id, first(season ORDER BY ingested_at DESC, raw_content DESC) AS season,
         first(actions ORDER BY ingested_at DESC, raw_content DESC) AS actions
  FROM fetch_usability WHERE usable GROUP BY game_id
),
elements AS (
  SELECT game_id, season, unnest(json_extract(actions, '$[*]')) AS a,
         unnest(range(1, CAST(json_array_length(actions) AS BIGINT) + 1)) AS pos
  FROM latest
),
keyed AS (
  SELECT game_id, season, pos, a, unnest(json_keys(a)) AS k,
         unnest(range(1, len(json_keys(a)) + 1)) AS key_pos
  FROM elements WHERE json_type(a) = 'OBJECT'
),
fields AS (
  SELECT game_id, season, pos,
         first(v ORDER BY key_pos) FILTER (WHERE lower(k) = 'actionnumber') AS actionnumber,
         first(v ORDER BY key_pos) FILTER (WHERE lower(k) = 'personid') AS personid,
         first(v ORDER BY key_pos) FILTER (WHERE lower(k) = 'playername') AS playername,
         first(v ORDER BY key_pos) FILTER (WHERE lower(k) = 'teamtricode') AS teamtricode,
         first(v ORDER BY key_pos) FILTER (WHERE lower(k) = 'actiontype') AS actiontype,
         first(v ORDER BY key_pos) FILTER (WHERE lower(k) = 'shotresult') AS shotresult,
         first(v ORDER BY key_pos) FILTER (WHERE lower(k) = 'turnovertotal') AS turnovertotal,
         first(v ORDER BY key_pos) FILTER (WHERE lower(k) = 'stealpersonid') AS stealpersonid,
         first(v ORDER BY key_pos) FILTER (WHERE lower(k) = 'blockpersonid') AS blockpersonid,
         first(v ORDER BY key_pos) FILTER (WHERE lower(k) = 'assistpersonid') AS assistpersonid,
         first(v ORDER BY key_pos) FILTER (WHERE lower(k) = 'timeactual') AS timeactual,
         first(v ORDER BY key_pos) FILTER (WHERE lower(k) = 'scorehome') AS scorehome,
         first(v ORDER BY key_pos) FILTER (WHERE lower(k) = 'scoreaway') AS scoreaway
  FROM (SELECT *, json_extract_string(a, k) AS v FROM keyed)
  GROUP BY game_id, season, pos
),
-- Lenient integers: "4", 4, 25.0 (truncated), true/false; junk is null.
-- Scores count only when they are whole numbers.
typed AS (
  SELECT game_id, season, pos, playername, teamtricode,
         coalesce(lower(actiontype), '') AS t,
         coalesce(lower(shotresult), '') = 'made' AS made,
         [CASE WHEN regexp_full_match(trim(x), '[+-]?[0-9]+') THEN TRY_CAST(trim(x) AS BIGINT)
               WHEN lower(trim(x)) = 'true' THEN 1
               WHEN lower(trim(x)) = 'false' THEN 0
               ELSE TRY_CAST(trunc(TRY_CAST(trim(x) AS DOUBLE)) AS BIGINT) END
          FOR x IN [actionnumber, personid, turnovertotal, stealpersonid, blockpersonid,
                    assistpersonid]] AS n,
         [CASE WHEN regexp_full_match(trim(x), '[+-]?[0-9]+') THEN TRY_CAST(trim(x) AS BIGINT) END
          FOR x IN [scorehome, scoreaway]] AS score,
         CAST(timezone('America/New_York',
                       timezone('UTC', TRY_CAST(regexp_replace(trim(timeactual), 'Z$', '') AS TIMESTAMP)))
              AS DATE) AS local_day
  FROM fields
)
SELECT game_id, season, pos, playername, teamtricode, t, made, local_day,
       n[1] AS an, n[2] AS pid, n[3] AS tov_total, n[4] AS stl_id, n[5] AS blk_id, n[6] AS ast_id,
       score[1] AS score_home, score[2] AS score_away
FROM typed
