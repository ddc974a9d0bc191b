-- Betting lines in canonical columns; spread alias resolves to spread_close here.
SELECT CAST(game_id AS VARCHAR) AS game_id,
       CAST(CASE WHEN isnan(spread_close) THEN NULL ELSE spread_close END AS DOUBLE) AS spread_line,
       team_favorite_id
FROM betting_lines
