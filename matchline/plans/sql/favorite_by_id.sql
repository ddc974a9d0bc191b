-- Home team named as the favourite by the game's line (no line or null favourite gives 0).
WITH lo AS (
  SELECT game_id, team_favorite_id FROM (
    SELECT CAST(game_id AS VARCHAR) AS game_id, team_favorite_id,
           row_number() OVER (PARTITION BY game_id
                              ORDER BY updated_at DESC NULLS LAST,
                                       CASE WHEN isnan(spread_close) THEN NULL ELSE spread_close END ASC NULLS LAST,
                                       team_favorite_id ASC NULLS LAST) AS rn
    FROM betting_lines) WHERE rn = 1
)
SELECT CAST(s.game_id AS VARCHAR) AS game_id,
       CAST(CASE WHEN lo.team_favorite_id = s.home_team THEN 1 ELSE 0 END AS INTEGER) AS home_favorite
FROM schedules s LEFT JOIN lo ON lo.game_id = CAST(s.game_id AS VARCHAR)
WHERE s.game_type = 'REG' AND s.season BETWEEN 2010 AND 2024
