-- Days of rest of both sides before each regular-season game of 2010..2024.
WITH g AS (
  SELECT CAST(game_id AS VARCHAR) AS game_id, season, week, home_team, away_team,
         CAST(COALESCE(
           CASE WHEN regexp_full_match(gameday, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(gameday, '%Y-%m-%d') END,
           CASE WHEN regexp_full_match(gameday, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(gameday, '%m/%d/%Y') END
         ) AS TIMESTAMP) AS dt0
  FROM schedules WHERE game_type = 'REG' AND season BETWEEN 2010 AND 2024
), gd AS (
  SELECT *, CASE WHEN (SELECT count(dt0) FROM g) = 0
                 THEN CAST(make_date(season, 1, 1) + 7 * COALESCE(week, 0) AS TIMESTAMP) ELSE dt0 END AS game_dt
  FROM g
), l AS (
  SELECT game_id, game_dt, 'home' AS side, home_team AS team FROM gd
  UNION ALL
  SELECT game_id, game_dt, 'away', away_team FROM gd
), r AS (
  SELECT game_id, side,
         CAST(greatest(COALESCE(date_sub('day', lag(game_dt) OVER w, game_dt), 14), 0) AS DOUBLE) AS days_rest
  FROM l
  WINDOW w AS (PARTITION BY team ORDER BY game_dt ASC NULLS LAST, game_id ASC)
)
SELECT game_id,
       max(CASE WHEN side = 'home' THEN days_rest END) AS home_days_rest,
       max(CASE WHEN side = 'away' THEN days_rest END) AS away_days_rest,
       max(CASE WHEN side = 'home' THEN days_rest END) - max(CASE WHEN side = 'away' THEN days_rest END) AS rest_diff
FROM r GROUP BY game_id
