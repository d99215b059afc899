-- Games final on the three days before the run date, from each league's
-- latest schedule fetch per season year. The run date is the day after the
-- newest final game of those schedules.
WITH latest AS (
    SELECT league_id, raw_content,
           row_number() OVER (PARTITION BY league_id,
                                           json_extract_string(raw_content, '$.leagueSchedule.seasonYear')
                              ORDER BY ingested_at DESC, raw_content DESC) AS rn
    FROM schedule_docs
    WHERE json_valid(raw_content)
), dates AS (
    SELECT unnest(CAST(json_extract(raw_content, '$.leagueSchedule.gameDates') AS JSON[])) AS d
    FROM latest WHERE rn = 1
), games AS (
    SELECT CAST(strptime(json_extract_string(d, '$.gameDate'), '%m/%d/%Y %H:%M:%S') AS DATE) AS day,
           unnest(CAST(json_extract(d, '$.games') AS JSON[])) AS g
    FROM dates
), finals AS (
    SELECT DISTINCT json_extract_string(g, '$.gameId') AS game_id, day AS game_date
    FROM games
    WHERE TRY_CAST(json_extract_string(g, '$.gameStatus') AS INTEGER) = 3
), run AS (
    SELECT max(game_date) + 1 AS as_of FROM finals
)
SELECT game_id, game_date
FROM finals, run
WHERE game_date BETWEEN as_of - 3 AND as_of - 1 AND game_id IS NOT NULL
