-- Form over each team's previous three regular-season sides of 2010..2024, across seasons.
WITH g AS (
  SELECT CAST(game_id AS VARCHAR) AS game_id, season, week, home_team, away_team,
         CAST(COALESCE(
           CASE WHEN regexp_full_match(gameday, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(gameday, '%Y-%m-%d') END,
           CASE WHEN regexp_full_match(gameday, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(gameday, '%m/%d/%Y') END
         ) AS TIMESTAMP) AS dt0,
         CASE WHEN isnan(home_score) THEN NULL ELSE home_score END AS hs,
         CASE WHEN isnan(away_score) THEN NULL ELSE away_score END AS aws
  FROM schedules WHERE game_type = 'REG' AND season BETWEEN 2010 AND 2024
), gd AS (
  SELECT *, CASE WHEN (SELECT count(dt0) FROM g) = 0
                 THEN CAST(make_date(season, 1, 1) + 7 * COALESCE(week, 0) AS TIMESTAMP) ELSE dt0 END AS game_dt
  FROM g
), l AS (
  SELECT game_id, game_dt, 'home' AS side, home_team AS team, hs AS pf, aws AS pa FROM gd
  UNION ALL
  SELECT game_id, game_dt, 'away', away_team, aws, hs FROM gd
), lw AS (
  SELECT *, CASE WHEN pf > pa THEN 1 ELSE 0 END AS win, COALESCE(pf, 0) - COALESCE(pa, 0) AS margin FROM l
)
SELECT game_id, side, team,
  COALESCE(avg(win) OVER w, 0.0) AS recent_win_pct_3,
  COALESCE(avg(margin) OVER w, 0.0) AS recent_pdpg_3
FROM lw
WINDOW w AS (PARTITION BY team ORDER BY game_dt ASC NULLS LAST, game_id ASC ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
