-- uses: latest_actions
-- Finished games of the latest schedules and of all game logs, with the state
-- of their play-by-play. Only usable fetches have latest actions.
WITH latest AS (
  SELECT raw_content, row_number() OVER (
           PARTITION BY league_id, json_extract_string(raw_content, '$.leagueSchedule.seasonYear')
           ORDER BY ingested_at DESC, raw_content DESC) AS rn
  FROM schedule_docs WHERE json_valid(raw_content)
),
dates AS (
  SELECT unnest(CAST(json_extract(raw_content, '$.leagueSchedule.gameDates') AS JSON[])) AS d FROM latest WHERE rn = 1
),
planned AS (
  SELECT json_extract_string(d, '$.gameDate') AS day, unnest(CAST(json_extract(d, '$.games') AS JSON[])) AS g FROM dates
),
logs AS (
  SELECT list_transform(CAST(json_extract(raw_content, '$.resultSets[0].headers') AS VARCHAR[]), lambda h: lower(h)) AS h,
         CAST(json_extract(raw_content, '$.resultSets[0].rowSet') AS JSON[]) AS entries
  FROM game_logs WHERE json_valid(raw_content)
),
cells AS (SELECT h, CAST(unnest(entries) AS VARCHAR[]) AS r FROM logs),
finished AS (
  SELECT json_extract_string(g, '$.gameId') AS game_id, CAST(try_strptime(day, '%m/%d/%Y %H:%M:%S') AS DATE) AS game_date
  FROM planned WHERE TRY_CAST(json_extract_string(g, '$.gameStatus') AS INTEGER) = 3
  UNION ALL
  SELECT r[list_position(h, 'game_id')], CAST(try_strptime(r[list_position(h, 'game_date')], '%Y-%m-%d') AS DATE) FROM cells
),
fetched AS (SELECT game_id, count(*) AS fetches, max(ingested_at) AS last_fetch FROM pbp_docs GROUP BY game_id),
closed AS (SELECT game_id, bool_or(t = 'game') AS closed FROM latest_actions GROUP BY game_id)
SELECT f.game_id, min(f.game_date) AS game_date, coalesce(any_value(fetches), 0) AS fetches,
       any_value(last_fetch) AS last_fetch,
       CASE WHEN any_value(fetches) IS NULL THEN 'absent' WHEN any_value(closed) IS NULL THEN 'broken'
            WHEN any_value(closed) THEN 'complete' ELSE 'partial' END AS state
FROM finished f LEFT JOIN fetched USING (game_id) LEFT JOIN closed USING (game_id)
WHERE f.game_id <> '' GROUP BY f.game_id
