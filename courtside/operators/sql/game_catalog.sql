-- One row per game id of every season's game logs, named by each document's
-- own headers (case ignored), keeping the smallest (game date, season) with
-- nulls last.
WITH docs AS (
    SELECT season,
           list_transform(CAST(json_extract(raw_content, '$.resultSets[0].headers') AS VARCHAR[]),
                          lambda h: lower(h)) AS headers,
           CAST(json_extract(raw_content, '$.resultSets[0].rowSet') AS JSON[]) AS rows_
    FROM game_logs
    WHERE json_valid(raw_content)
), cells AS (
    SELECT season, headers, CAST(unnest(rows_) AS VARCHAR[]) AS r FROM docs
), named AS (
    SELECT r[list_position(headers, 'game_id')] AS game_id,
           try_strptime(r[list_position(headers, 'game_date')], '%Y-%m-%d')::DATE AS game_date,
           season
    FROM cells
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY game_id
                                 ORDER BY game_date NULLS LAST, season NULLS LAST) AS rn
    FROM named WHERE game_id IS NOT NULL
)
SELECT game_id, game_date, season FROM ranked WHERE rn = 1
