-- Two rows per regular-season game, one per side.
WITH g AS (
  SELECT CAST(game_id AS VARCHAR) AS game_id, CAST(season AS INTEGER) AS season, CAST(week AS INTEGER) AS week,
         home_team, away_team,
         CASE WHEN isnan(home_score) THEN NULL ELSE home_score END AS hs,
         CASE WHEN isnan(away_score) THEN NULL ELSE away_score END AS aws
  FROM schedules WHERE game_type = 'REG'
), l AS (
  SELECT game_id, season, week, 'home' AS side, home_team AS team, away_team AS opp, hs AS points_for, aws AS points_against FROM g
  UNION ALL
  SELECT game_id, season, week, 'away', away_team, home_team, aws, hs FROM g
)
SELECT game_id, season, week, side, team, opp,
       CAST(points_for AS DOUBLE) AS points_for, CAST(points_against AS DOUBLE) AS points_against,
       CAST(CASE WHEN points_for > points_against THEN 1 ELSE 0 END AS INTEGER) AS win,
       CAST(COALESCE(points_for, 0) - COALESCE(points_against, 0) AS DOUBLE) AS margin
FROM l
