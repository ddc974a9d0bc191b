-- The ten non-betting features of every regular-season game of 2010..2024, history across seasons.
WITH sc AS (
  SELECT CAST(game_id AS VARCHAR) AS game_id, CAST(season AS INTEGER) AS season, CAST(week AS INTEGER) AS week,
         game_type, home_team, away_team,
         CAST(COALESCE(
           CASE WHEN regexp_full_match(gameday, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(gameday, '%Y-%m-%d') END,
           CASE WHEN regexp_full_match(gameday, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(gameday, '%m/%d/%Y') END
         ) AS TIMESTAMP) AS dt0,
         CASE WHEN isnan(home_score) THEN NULL ELSE home_score END AS hs,
         CASE WHEN isnan(away_score) THEN NULL ELSE away_score END AS aws,
         CASE WHEN isnan(spread_line) THEN NULL ELSE spread_line END AS sched_spread
  FROM schedules WHERE game_type = 'REG'
), g0 AS (
  SELECT * FROM sc WHERE season BETWEEN 2010 AND 2024
), g AS (
  SELECT *, CASE WHEN (SELECT count(dt0) FROM g0) = 0
                 THEN CAST(make_date(season, 1, 1) + 7 * COALESCE(week, 0) AS TIMESTAMP) ELSE dt0 END AS game_dt,
         CASE WHEN hs > aws THEN 1 ELSE 0 END AS home_win
  FROM g0
), l0 AS (
  SELECT game_id, season, game_dt, 'home' AS side, home_team AS team, hs AS pf, aws AS pa FROM g
  UNION ALL
  SELECT game_id, season, game_dt, 'away', away_team, aws, hs FROM g
), l AS (
  SELECT *, CASE WHEN pf > pa THEN 1 ELSE 0 END AS win, COALESCE(pf, 0) - COALESCE(pa, 0) AS margin FROM l0
), hist AS (
  SELECT game_id, side, team, season,
         COALESCE(avg(win) OVER w3, 0.0) AS rw,
         COALESCE(avg(margin) OVER w3, 0.0) AS rm,
         CAST(greatest(COALESCE(date_sub('day', lag(game_dt) OVER w, game_dt), 14), 0) AS DOUBLE) AS rest
  FROM l
  WINDOW w AS (PARTITION BY team ORDER BY game_dt ASC NULLS LAST, game_id ASC),
         w3 AS (PARTITION BY team ORDER BY game_dt ASC NULLS LAST, game_id ASC ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
), pl AS (
  SELECT season, home_team AS team, hs AS pf, aws AS pa FROM sc WHERE season BETWEEN 2009 AND 2024
  UNION ALL
  SELECT season, away_team, aws, hs FROM sc WHERE season BETWEEN 2009 AND 2024
), pr AS (
  SELECT season + 1 AS season, team,
         CAST(sum(CASE WHEN pf > pa THEN 1 ELSE 0 END) AS DOUBLE) / count(*) AS pw,
         CAST(COALESCE(sum(pf), 0) - COALESCE(sum(pa), 0) AS DOUBLE) / count(*) AS pd
  FROM pl GROUP BY season, team
), td AS (
  SELECT team_abbr AS team, team_conf AS conference, team_division AS division,
         CASE WHEN isnan(team_lat) THEN NULL ELSE team_lat END AS latitude,
         CASE WHEN isnan(team_lng) THEN NULL ELSE team_lng END AS longitude
  FROM teams WHERE team_abbr IS NOT NULL
), t AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY team ORDER BY conference ASC NULLS LAST, division ASC NULLS LAST,
                                                          latitude ASC NULLS LAST, longitude ASC NULLS LAST) AS rn
    FROM td) WHERE rn = 1
), lo AS (
  SELECT game_id, spread_line, team_favorite_id FROM (
    SELECT CAST(game_id AS VARCHAR) AS game_id,
           CASE WHEN isnan(spread_close) THEN NULL ELSE spread_close END AS spread_line,
           team_favorite_id,
           row_number() OVER (PARTITION BY game_id
                              ORDER BY updated_at DESC NULLS LAST,
                                       CASE WHEN isnan(spread_close) THEN NULL ELSE spread_close END ASC NULLS LAST,
                                       team_favorite_id ASC NULLS LAST) AS rn
    FROM betting_lines) WHERE rn = 1
), j AS (
  SELECT g.*, COALESCE(lo.spread_line, g.sched_spread, 0.0) AS spread,
         CASE WHEN lo.team_favorite_id = g.home_team THEN 1.0 ELSE 0.0 END AS fav,
         COALESCE(hp.pw, 0.0) AS hpw, COALESCE(hp.pd, 0.0) AS hpd,
         COALESCE(ap.pw, 0.0) AS apw, COALESCE(ap.pd, 0.0) AS apd,
         COALESCE(hh.rw, 0.0) AS hrw, COALESCE(hh.rm, 0.0) AS hrm,
         COALESCE(ah.rw, 0.0) AS arw, COALESCE(ah.rm, 0.0) AS arm,
         COALESCE(hh.rest, 0.0) AS hrest, COALESCE(ah.rest, 0.0) AS arest,
         CASE WHEN ht.division IS NOT NULL AND tw.division IS NOT NULL AND ht.division = tw.division THEN 1.0 ELSE 0.0 END AS divg,
         CASE WHEN ht.conference IS NOT NULL AND tw.conference IS NOT NULL AND ht.conference = tw.conference THEN 1.0 ELSE 0.0 END AS confg,
         radians(tw.latitude) AS p1, radians(ht.latitude) AS p2,
         radians(ht.latitude) - radians(tw.latitude) AS dlat,
         radians(ht.longitude) - radians(tw.longitude) AS dlon
  FROM g
  LEFT JOIN lo ON lo.game_id = g.game_id
  LEFT JOIN pr hp ON hp.season = g.season AND hp.team = g.home_team
  LEFT JOIN pr ap ON ap.season = g.season AND ap.team = g.away_team
  LEFT JOIN hist hh ON hh.game_id = g.game_id AND hh.side = 'home'
  LEFT JOIN hist ah ON ah.game_id = g.game_id AND ah.side = 'away'
  LEFT JOIN t ht ON ht.team = g.home_team
  LEFT JOIN t tw ON tw.team = g.away_team
), k AS (
  SELECT *, pow(sin(dlat / 2), 2) + cos(p1) * cos(p2) * pow(sin(dlon / 2), 2) AS hav FROM j
)
SELECT game_id,
       hrw AS home_recent_win_pct_3, hrm AS home_recent_pdpg_3, arw AS away_recent_win_pct_3, arm AS away_recent_pdpg_3,
       hrest AS home_days_rest, arest AS away_days_rest, hrest - arest AS rest_diff,
       divg AS divisional_game, confg AS conference_game, COALESCE(2 * 6371.0 * asin(sqrt(CASE WHEN hav > 1 THEN 1.0 ELSE hav END)), 0.0) AS away_travel_km
FROM k
