-- uses: fetch_usability
-- Every action of each game's latest usable fetch in game order: period
-- ascending (missing is 1), seconds left descending (a missing clock counts
-- as a full 720-second period), action number ascending (missing is 0), then
-- list position.
WITH latest AS (
  SELECT game_id, first(actions ORDER BY ingested_at DESC, raw_content DESC) AS actions
  FROM fetch_usability WHERE usable GROUP BY game_id
),
elements AS (
  SELECT game_id, unnest(json_extract(actions, '$[*]')) AS a,
         unnest(range(1, CAST(json_array_length(actions) AS BIGINT) + 1)) AS pos
  FROM latest
),
fields AS (
  SELECT game_id, pos,
         [CASE WHEN json_type(a) = 'OBJECT'
               THEN json_extract_string(a, list_filter(json_keys(a), lambda k: lower(k) = name)[1]) END
          FOR name IN ['clock', 'period', 'actionnumber']] AS f
  FROM elements
),
-- Lenient integers: "4", 4, 25.0 (truncated), true/false; junk is null.
typed AS (
  SELECT game_id, pos, f[1] AS clock,
         [CASE WHEN regexp_full_match(trim(x), '[+-]?[0-9]+') THEN TRY_CAST(trim(x) AS BIGINT)
               WHEN lower(trim(x)) = 'true' THEN 1
               WHEN lower(trim(x)) = 'false' THEN 0
               ELSE TRY_CAST(trunc(TRY_CAST(trim(x) AS DOUBLE)) AS BIGINT) END
          FOR x IN [f[2], f[3]]] AS n
  FROM fields
),
timed AS (
  SELECT game_id, pos, clock, n[2] AS actionnumber, coalesce(n[1], 1) AS period,
         CASE WHEN regexp_matches(clock, 'PT(\d+)M(\d+\.?\d*)S')
              THEN CAST(regexp_extract(clock, 'PT(\d+)M(\d+\.?\d*)S', 1) AS DOUBLE) * 60
                   + CAST(regexp_extract(clock, 'PT(\d+)M(\d+\.?\d*)S', 2) AS DOUBLE)
              ELSE 0.0 END AS clock_left
  FROM typed
)
SELECT game_id,
       row_number() OVER (PARTITION BY game_id
                          ORDER BY period, CASE WHEN clock IS NULL THEN 720.0 ELSE clock_left END DESC,
                                   coalesce(actionnumber, 0), pos) AS seq,
       actionnumber, period, clock_left,
       CASE WHEN period > 4 THEN 300 ELSE 720 END AS period_length,
       CASE WHEN period > 4 THEN 300 ELSE 720 END - clock_left AS elapsed
FROM timed
