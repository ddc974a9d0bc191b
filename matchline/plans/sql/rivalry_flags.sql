-- Divisional and conference flags of every regular-season game of 2010..2024 (exact text, both non-null).
WITH td AS (
  SELECT team_abbr AS team, team_conf AS conference, team_division AS division,
         CASE WHEN isnan(team_lat) THEN NULL ELSE team_lat END AS latitude,
         CASE WHEN isnan(team_lng) THEN NULL ELSE team_lng END AS longitude
  FROM teams WHERE team_abbr IS NOT NULL
), t AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY team ORDER BY conference ASC NULLS LAST, division ASC NULLS LAST,
                                                          latitude ASC NULLS LAST, longitude ASC NULLS LAST) AS rn
    FROM td) WHERE rn = 1
)
SELECT CAST(s.game_id AS VARCHAR) AS game_id,
       CAST(CASE WHEN h.division IS NOT NULL AND a.division IS NOT NULL AND h.division = a.division THEN 1 ELSE 0 END AS INTEGER) AS divisional_game,
       CAST(CASE WHEN h.conference IS NOT NULL AND a.conference IS NOT NULL AND h.conference = a.conference THEN 1 ELSE 0 END AS INTEGER) AS conference_game
FROM schedules s
LEFT JOIN t h ON h.team = s.home_team
LEFT JOIN t a ON a.team = s.away_team
WHERE s.game_type = 'REG' AND s.season BETWEEN 2010 AND 2024
