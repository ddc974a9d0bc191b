-- Both sides' previous-season strength on every regular-season game of 2010..2024.
WITH g AS (
  SELECT season, home_team, away_team,
         CASE WHEN isnan(home_score) THEN NULL ELSE home_score END AS hs,
         CASE WHEN isnan(away_score) THEN NULL ELSE away_score END AS aws
  FROM schedules WHERE game_type = 'REG' AND season BETWEEN 2009 AND 2024
), l AS (
  SELECT season, home_team AS team, hs AS pf, aws AS pa FROM g
  UNION ALL
  SELECT season, away_team, aws, hs FROM g
), p AS (
  SELECT season + 1 AS season, team,
         CAST(sum(CASE WHEN pf > pa THEN 1 ELSE 0 END) AS DOUBLE) / count(*) AS w,
         CAST(COALESCE(sum(pf), 0) - COALESCE(sum(pa), 0) AS DOUBLE) / count(*) AS d
  FROM l GROUP BY season, team
)
SELECT CAST(s.game_id AS VARCHAR) AS game_id, CAST(s.season AS INTEGER) AS season,
       COALESCE(h.w, 0.0) AS home_prev_win_pct, COALESCE(h.d, 0.0) AS home_prev_pdpg,
       COALESCE(a.w, 0.0) AS away_prev_win_pct, COALESCE(a.d, 0.0) AS away_prev_pdpg
FROM schedules s
LEFT JOIN p h ON h.season = s.season AND h.team = s.home_team
LEFT JOIN p a ON a.season = s.season AND a.team = s.away_team
WHERE s.game_type = 'REG' AND s.season BETWEEN 2010 AND 2024
