-- Home win rate per league and season over played regular-season games.
WITH s AS (
  SELECT CAST(game_id AS VARCHAR) AS game_id, league, CAST(season AS INTEGER) AS season, CAST(week AS INTEGER) AS week,
         game_type, home_team, away_team, gameday,
         CASE WHEN isnan(home_score) THEN NULL ELSE home_score END AS home_score,
         CASE WHEN isnan(away_score) THEN NULL ELSE away_score END AS away_score,
         CASE WHEN isnan(spread_line) THEN NULL ELSE spread_line END AS spread_line,
         CASE WHEN isnan(total_line) THEN NULL ELSE total_line END AS total_line
  FROM schedules
)
SELECT league, season, count(*) AS games,
       CAST(sum(CASE WHEN home_score > away_score THEN 1 ELSE 0 END) AS BIGINT) AS home_wins,
       CAST(sum(CASE WHEN home_score = away_score THEN 1 ELSE 0 END) AS BIGINT) AS ties,
       CAST(sum(CASE WHEN home_score > away_score THEN 1 ELSE 0 END) AS DOUBLE) / count(*) AS home_win_rate
FROM s WHERE game_type = 'REG' AND home_score IS NOT NULL AND away_score IS NOT NULL
GROUP BY league, season
