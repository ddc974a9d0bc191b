-- Great-circle km from the away team's home to the home team's, 0 when a coordinate is missing.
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
), j AS (
  SELECT CAST(s.game_id AS VARCHAR) AS game_id,
         radians(a.latitude) AS p1, radians(h.latitude) AS p2,
         radians(h.latitude) - radians(a.latitude) AS dlat,
         radians(h.longitude) - radians(a.longitude) AS dlon
  FROM schedules s
  LEFT JOIN t h ON h.team = s.home_team
  LEFT JOIN t a ON a.team = s.away_team
  WHERE s.game_type = 'REG' AND s.season BETWEEN 2010 AND 2024
), hv AS (
  SELECT game_id, pow(sin(dlat / 2), 2) + cos(p1) * cos(p2) * pow(sin(dlon / 2), 2) AS a FROM j
)
SELECT game_id, COALESCE(2 * 6371.0 * asin(sqrt(CASE WHEN a > 1 THEN 1.0 ELSE a END)), 0.0) AS away_travel_km
FROM hv
