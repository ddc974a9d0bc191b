-- Against-the-spread record per team and season over played regular-season games.
WITH s AS (
  SELECT CAST(game_id AS VARCHAR) AS game_id, league, CAST(season AS INTEGER) AS season, CAST(week AS INTEGER) AS week,
         game_type, home_team, away_team, gameday,
         CASE WHEN isnan(home_score) THEN NULL ELSE home_score END AS home_score,
         CASE WHEN isnan(away_score) THEN NULL ELSE away_score END AS away_score,
         CASE WHEN isnan(spread_line) THEN NULL ELSE spread_line END AS spread_line,
         CASE WHEN isnan(total_line) THEN NULL ELSE total_line END AS total_line
  FROM schedules
),
lo AS (
  SELECT game_id, spread_line, total_close FROM (
    SELECT CAST(game_id AS VARCHAR) AS game_id,
           CASE WHEN isnan(spread_close) THEN NULL ELSE spread_close END AS spread_line,
           CASE WHEN isnan(total_close) THEN NULL ELSE total_close END AS total_close,
           row_number() OVER (PARTITION BY game_id
                              ORDER BY updated_at DESC NULLS LAST,
                                       CASE WHEN isnan(spread_close) THEN NULL ELSE spread_close END ASC NULLS LAST,
                                       team_favorite_id ASC NULLS LAST) AS rn
    FROM betting_lines WHERE game_id IS NOT NULL) WHERE rn = 1
), sl AS (
  SELECT s.*, COALESCE(lo.spread_line, s.spread_line) AS spread, COALESCE(lo.total_close, s.total_line) AS total
  FROM s LEFT JOIN lo ON lo.game_id = s.game_id
)
, g AS (SELECT season, home_team, away_team, home_score - away_score + spread AS adj FROM sl
        WHERE game_type = 'REG' AND home_score IS NOT NULL AND away_score IS NOT NULL AND spread IS NOT NULL),
m AS (SELECT season, home_team AS team, adj AS m FROM g UNION ALL SELECT season, away_team, -adj FROM g)
SELECT season, team,
       CAST(sum(CASE WHEN m > 0 THEN 1 ELSE 0 END) AS BIGINT) AS covers,
       CAST(sum(CASE WHEN m < 0 THEN 1 ELSE 0 END) AS BIGINT) AS fails,
       CAST(sum(CASE WHEN m = 0 THEN 1 ELSE 0 END) AS BIGINT) AS pushes
FROM m GROUP BY season, team
