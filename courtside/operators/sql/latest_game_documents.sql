-- uses: fetch_usability
-- One row per game: fetch and unusable-fetch counts, and the latest usable
-- fetch's time, action count and season (ties on ingested_at: larger
-- raw_content).
SELECT game_id,
       count(*) AS fetches,
       count(*) FILTER (WHERE NOT usable) AS unusable,
       max(ingested_at) FILTER (WHERE usable) AS latest_ingested_at,
       first(json_array_length(actions) ORDER BY ingested_at DESC, raw_content DESC) FILTER (WHERE usable) AS actions,
       first(season ORDER BY ingested_at DESC, raw_content DESC) FILTER (WHERE usable) AS season
FROM fetch_usability
GROUP BY game_id
