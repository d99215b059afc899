-- The player and team snapshot archive as stored: per entity, league,
-- ingestion date and season, the day's last document (latest ingested_at,
-- ties: larger raw_content).
WITH docs AS (
  SELECT 'players' AS entity, league_id, season, raw_content, ingested_at FROM player_docs
  UNION ALL
  SELECT 'teams' AS entity, league_id, season, raw_content, ingested_at FROM team_docs
)
SELECT entity, league_id, CAST(ingested_at AS DATE) AS ingest_date, season,
       first(raw_content ORDER BY ingested_at DESC, raw_content DESC) AS raw_content,
       max(ingested_at) AS ingested_at
FROM docs
GROUP BY entity, league_id, CAST(ingested_at AS DATE), season
