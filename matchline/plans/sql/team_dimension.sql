-- One row per team: first canonical row by conference, division, latitude, longitude (nulls last).
WITH td AS (
  SELECT team_abbr AS team, team_conf AS conference, team_division AS division,
         CAST(CASE WHEN isnan(team_lat) THEN NULL ELSE team_lat END AS DOUBLE) AS latitude,
         CAST(CASE WHEN isnan(team_lng) THEN NULL ELSE team_lng END AS DOUBLE) AS longitude
  FROM teams WHERE team_abbr IS NOT NULL
)
SELECT team, conference, division, latitude, longitude FROM (
  SELECT *, row_number() OVER (PARTITION BY team ORDER BY conference ASC NULLS LAST, division ASC NULLS LAST,
                                                        latitude ASC NULLS LAST, longitude ASC NULLS LAST) AS rn
  FROM td) WHERE rn = 1
