-- All-time record of every pair of teams in played REG and POST games.
WITH s AS (
  SELECT CAST(game_id AS VARCHAR) AS game_id, league, CAST(season AS INTEGER) AS season, CAST(week AS INTEGER) AS week,
         game_type, home_team, away_team, gameday,
         CASE WHEN isnan(home_score) THEN NULL ELSE home_score END AS home_score,
         CASE WHEN isnan(away_score) THEN NULL ELSE away_score END AS away_score,
         CASE WHEN isnan(spread_line) THEN NULL ELSE spread_line END AS spread_line,
         CASE WHEN isnan(total_line) THEN NULL ELSE total_line END AS total_line
  FROM schedules
)
, p AS (
  SELECT least(home_team, away_team) AS team_a, greatest(home_team, away_team) AS team_b, season,
         CASE WHEN home_team < away_team THEN home_score ELSE away_score END AS ap,
         CASE WHEN home_team < away_team THEN away_score ELSE home_score END AS bp
  FROM s WHERE game_type IN ('REG', 'POST') AND home_score IS NOT NULL AND away_score IS NOT NULL
)
SELECT team_a, team_b, count(*) AS games,
       CAST(sum(CASE WHEN ap > bp THEN 1 ELSE 0 END) AS BIGINT) AS a_wins,
       CAST(sum(CASE WHEN bp > ap THEN 1 ELSE 0 END) AS BIGINT) AS b_wins,
       CAST(sum(CASE WHEN ap = bp THEN 1 ELSE 0 END) AS BIGINT) AS ties,
       sum(ap) AS a_points, sum(bp) AS b_points, max(season) AS last_season
FROM p GROUP BY team_a, team_b
