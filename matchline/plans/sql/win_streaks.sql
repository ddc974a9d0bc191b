-- Longest run of consecutive wins per team in played REG and POST games, across seasons.
WITH s AS (
  SELECT CAST(game_id AS VARCHAR) AS game_id, league, CAST(season AS INTEGER) AS season, CAST(week AS INTEGER) AS week,
         game_type, home_team, away_team, gameday,
         CASE WHEN isnan(home_score) THEN NULL ELSE home_score END AS home_score,
         CASE WHEN isnan(away_score) THEN NULL ELSE away_score END AS away_score,
         CASE WHEN isnan(spread_line) THEN NULL ELSE spread_line END AS spread_line,
         CASE WHEN isnan(total_line) THEN NULL ELSE total_line END AS total_line
  FROM schedules
)
, l AS (
  SELECT team, season, week, game_id, CASE WHEN pf > pa THEN 1 ELSE 0 END AS win FROM (
    SELECT home_team AS team, season, week, game_id, home_score AS pf, away_score AS pa FROM s WHERE game_type IN ('REG','POST') AND home_score IS NOT NULL AND away_score IS NOT NULL
    UNION ALL
    SELECT away_team, season, week, game_id, away_score, home_score FROM s WHERE game_type IN ('REG','POST') AND home_score IS NOT NULL AND away_score IS NOT NULL)
), n AS (
  SELECT *, row_number() OVER w AS pos, sum(1 - win) OVER w AS run FROM l
  WINDOW w AS (PARTITION BY team ORDER BY season, week, game_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), runs AS (
  SELECT team, run, count(*) AS len, min(pos) AS spos, arg_min(game_id, pos) AS sg, arg_max(game_id, pos) AS eg
  FROM n WHERE win = 1 GROUP BY team, run
), best AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY team ORDER BY len DESC, spos ASC) AS rk FROM runs) WHERE rk = 1
)
SELECT tm.team, CAST(COALESCE(best.len, 0) AS INTEGER) AS longest_streak, best.sg AS start_game_id, best.eg AS end_game_id
FROM (SELECT DISTINCT team FROM l) tm LEFT JOIN best ON best.team = tm.team
