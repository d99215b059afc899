-- Versions of each player's name and team over the snapshots of a league, but
-- for those of a season older than one that came before them.
WITH ordered AS (
  SELECT *, max(season) OVER o AS newest, row_number() OVER o AS n
  FROM (SELECT DISTINCT league_id, season, ingested_at, raw_content FROM player_docs)
  WINDOW o AS (PARTITION BY league_id ORDER BY ingested_at, season, raw_content)
),
docs AS (
  SELECT league_id, ingested_at, n,
         list_transform(CAST(json_extract(raw_content, '$.resultSets[0].headers') AS VARCHAR[]), lambda h: lower(h)) AS h,
         CAST(json_extract(raw_content, '$.resultSets[0].rowSet') AS JSON[]) AS entries
  FROM ordered WHERE season = newest AND json_valid(raw_content)
),
cells AS (
  SELECT league_id, ingested_at, n, h, CAST(unnest(entries) AS VARCHAR[]) AS r,
         unnest(range(len(entries))) AS place
  FROM docs
),
listed AS (
  SELECT league_id, ingested_at, n, place, TRY_CAST(r[list_position(h, 'player_id')] AS BIGINT) AS player_id,
         r[list_position(h, 'player_name')] AS player_name, TRY_CAST(r[list_position(h, 'team_id')] AS BIGINT) AS team_id,
         r[list_position(h, 'team_abbreviation')] AS team_abbreviation
  FROM cells
),
seen AS (
  SELECT *, lag({'a': player_name, 'b': team_id, 'c': team_abbreviation}) OVER (
              PARTITION BY league_id, player_id ORDER BY n) AS before
  FROM (SELECT * FROM listed WHERE player_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY league_id, player_id, n ORDER BY place DESC) = 1)
)
SELECT league_id, player_id, row_number() OVER p AS version, player_name, team_id, team_abbreviation,
       ingested_at AS valid_from, lead(ingested_at) OVER p AS valid_to
FROM seen
WHERE before IS NULL OR before.a IS DISTINCT FROM player_name OR before.b IS DISTINCT FROM team_id
   OR before.c IS DISTINCT FROM team_abbreviation
WINDOW p AS (PARTITION BY league_id, player_id ORDER BY n)
