-- The play-by-play archive as stored: per ingestion date and game, the day's
-- last fetch (latest ingested_at, ties: larger raw_content); fetches without
-- a body are not archived.
SELECT CAST(ingested_at AS DATE) AS ingest_date, game_id,
       first(season ORDER BY ingested_at DESC, raw_content DESC) AS season,
       first(raw_content ORDER BY ingested_at DESC, raw_content DESC) AS raw_content,
       max(ingested_at) AS ingested_at
FROM pbp_docs
WHERE raw_content IS NOT NULL
GROUP BY CAST(ingested_at AS DATE), game_id
