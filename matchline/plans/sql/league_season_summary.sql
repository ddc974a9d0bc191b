-- Size and scoring of every league season.
WITH s AS (
  SELECT CAST(game_id AS VARCHAR) AS game_id, league, CAST(season AS INTEGER) AS season, CAST(week AS INTEGER) AS week,
         game_type, home_team, away_team, gameday,
         CASE WHEN isnan(home_score) THEN NULL ELSE home_score END AS home_score,
         CASE WHEN isnan(away_score) THEN NULL ELSE away_score END AS away_score,
         CASE WHEN isnan(spread_line) THEN NULL ELSE spread_line END AS spread_line,
         CASE WHEN isnan(total_line) THEN NULL ELSE total_line END AS total_line
  FROM schedules
)
, tm AS (SELECT league, season, count(DISTINCT team) AS n_teams FROM (
          SELECT league, season, home_team AS team FROM s UNION ALL SELECT league, season, away_team FROM s) GROUP BY league, season)
SELECT s.league, s.season, count(*) AS n_games,
       CAST(sum(CASE WHEN game_type = 'REG' THEN 1 ELSE 0 END) AS BIGINT) AS n_reg,
       CAST(sum(CASE WHEN home_score IS NOT NULL AND away_score IS NOT NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_played,
       CAST(sum(CASE WHEN home_score IS NOT NULL AND away_score IS NOT NULL AND home_score = away_score THEN 1 ELSE 0 END) AS BIGINT) AS n_ties,
       avg(CASE WHEN home_score IS NOT NULL AND away_score IS NOT NULL THEN home_score + away_score END) AS avg_points,
       max(tm.n_teams) AS n_teams
FROM s JOIN tm ON tm.league = s.league AND tm.season = s.season
GROUP BY s.league, s.season
