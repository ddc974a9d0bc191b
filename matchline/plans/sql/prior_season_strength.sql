-- Previous-season strength for years 2010..2024 (reads 2009..2024), filed under season + 1.
WITH g AS (
  SELECT season, home_team, away_team,
         CASE WHEN isnan(home_score) THEN NULL ELSE home_score END AS hs,
         CASE WHEN isnan(away_score) THEN NULL ELSE away_score END AS aws
  FROM schedules WHERE game_type = 'REG' AND season BETWEEN 2009 AND 2024
), l AS (
  SELECT season, home_team AS team, hs AS pf, aws AS pa FROM g
  UNION ALL
  SELECT season, away_team, aws, hs FROM g
), t AS (
  SELECT season, team, count(*) AS games, sum(CASE WHEN pf > pa THEN 1 ELSE 0 END) AS wins,
         COALESCE(sum(pf), 0) AS pf, COALESCE(sum(pa), 0) AS pa
  FROM l GROUP BY season, team
)
SELECT CAST(season + 1 AS INTEGER) AS season, team,
       CAST(wins AS DOUBLE) / games AS prev_win_pct,
       CAST(pf - pa AS DOUBLE) / games AS prev_pdpg
FROM t
