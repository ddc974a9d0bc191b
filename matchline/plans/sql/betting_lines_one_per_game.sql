-- One line per exact game_id: latest updated_at, then smallest spread, then smallest favourite, nulls last.
SELECT game_id, spread_line, team_favorite_id, updated_at
FROM (
  SELECT CAST(game_id AS VARCHAR) AS game_id,
         CAST(CASE WHEN isnan(spread_close) THEN NULL ELSE spread_close END AS DOUBLE) AS spread_line,
         team_favorite_id, CAST(updated_at AS TIMESTAMP) AS updated_at,
         row_number() OVER (PARTITION BY game_id
                            ORDER BY updated_at DESC NULLS LAST,
                                     CASE WHEN isnan(spread_close) THEN NULL ELSE spread_close END ASC NULLS LAST,
                                     team_favorite_id ASC NULLS LAST) AS rn
  FROM betting_lines WHERE game_id IS NOT NULL
) WHERE rn = 1
