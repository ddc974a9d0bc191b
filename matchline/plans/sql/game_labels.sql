-- Home-win label of every regular-season game; ties, NaN and missing scores give 0.
SELECT CAST(game_id AS VARCHAR) AS game_id,
       CAST(season AS INTEGER) AS season,
       CAST(CASE WHEN NOT isnan(home_score) AND NOT isnan(away_score) AND home_score > away_score
                 THEN 1 ELSE 0 END AS INTEGER) AS home_win
FROM schedules
WHERE game_type = 'REG'
