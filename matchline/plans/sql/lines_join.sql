-- Spread and favourite of every regular-season game of 2010..2024: line, else schedule, else 0.
WITH lo AS (
  SELECT game_id, spread_line, team_favorite_id FROM (
    SELECT CAST(game_id AS VARCHAR) AS game_id,
           CASE WHEN isnan(spread_close) THEN NULL ELSE spread_close END AS spread_line,
           team_favorite_id,
           row_number() OVER (PARTITION BY game_id
                              ORDER BY updated_at DESC NULLS LAST,
                                       CASE WHEN isnan(spread_close) THEN NULL ELSE spread_close END ASC NULLS LAST,
                                       team_favorite_id ASC NULLS LAST) AS rn
    FROM betting_lines) WHERE rn = 1
)
SELECT CAST(s.game_id AS VARCHAR) AS game_id,
       CAST(COALESCE(lo.spread_line, CASE WHEN isnan(s.spread_line) THEN NULL ELSE s.spread_line END, 0.0) AS DOUBLE) AS spread_line,
       lo.team_favorite_id
FROM schedules s LEFT JOIN lo ON lo.game_id = CAST(s.game_id AS VARCHAR)
WHERE s.game_type = 'REG' AND s.season BETWEEN 2010 AND 2024
