-- Regular-season games, wins and points per team and season.
WITH g AS (
  SELECT season, home_team, away_team,
         CASE WHEN isnan(home_score) THEN NULL ELSE home_score END AS hs,
         CASE WHEN isnan(away_score) THEN NULL ELSE away_score END AS aws
  FROM schedules WHERE game_type = 'REG'
), l AS (
  SELECT season, home_team AS team, hs AS pf, aws AS pa FROM g
  UNION ALL
  SELECT season, away_team, aws, hs FROM g
)
SELECT CAST(season AS INTEGER) AS season, team,
       CAST(count(*) AS BIGINT) AS games,
       CAST(sum(CASE WHEN pf > pa THEN 1 ELSE 0 END) AS BIGINT) AS wins,
       CAST(COALESCE(sum(pf), 0) AS DOUBLE) AS pf,
       CAST(COALESCE(sum(pa), 0) AS DOUBLE) AS pa
FROM l GROUP BY season, team
