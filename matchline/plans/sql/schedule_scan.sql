-- Typed schedule for seasons 2009..2024, all game types.
SELECT CAST(game_id AS VARCHAR) AS game_id,
       CAST(season AS INTEGER) AS season,
       CAST(week AS INTEGER) AS week,
       game_type,
       CAST(COALESCE(
         CASE WHEN regexp_full_match(gameday, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(gameday, '%Y-%m-%d') END,
         CASE WHEN regexp_full_match(gameday, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(gameday, '%m/%d/%Y') END
       ) AS TIMESTAMP) AS game_dt,
       home_team,
       away_team,
       CAST(CASE WHEN isnan(home_score) THEN NULL ELSE home_score END AS DOUBLE) AS home_score,
       CAST(CASE WHEN isnan(away_score) THEN NULL ELSE away_score END AS DOUBLE) AS away_score,
       CAST(CASE WHEN isnan(spread_line) THEN NULL ELSE spread_line END AS DOUBLE) AS spread_line
FROM schedules
WHERE season BETWEEN 2009 AND 2024
