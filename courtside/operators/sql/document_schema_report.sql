-- Expected player columns that each snapshot document's headers lack
-- (headers lower-cased); an unparsable document lacks all of them.
WITH expected AS (
    SELECT ['player_id', 'player_name', 'team_id', 'team_abbreviation', 'age', 'player_height',
            'player_height_inches', 'player_weight', 'college', 'country', 'draft_year',
            'draft_round', 'draft_number', 'gp', 'pts', 'reb', 'ast', 'net_rating', 'oreb_pct',
            'dreb_pct', 'usg_pct', 'ts_pct', 'ast_pct'] AS cols
), docs AS (
    SELECT league_id, season, ingested_at,
           CASE WHEN json_valid(raw_content) THEN
               list_transform(CAST(json_extract(raw_content, '$.resultSets[0].headers') AS VARCHAR[]),
                              lambda h: lower(h))
           END AS headers
    FROM player_docs
)
SELECT DISTINCT league_id, season, ingested_at, unnest(list_filter(cols,
       lambda c: NOT list_contains(coalesce(headers, []::VARCHAR[]), c))) AS missing_column
FROM docs, expected
