-- Teams with more than one distinct canonical row (nulls equal to each other).
WITH td AS (
  SELECT team_abbr AS team, team_conf AS conference, team_division AS division,
         CASE WHEN isnan(team_lat) THEN NULL ELSE team_lat END AS latitude,
         CASE WHEN isnan(team_lng) THEN NULL ELSE team_lng END AS longitude
  FROM teams WHERE team_abbr IS NOT NULL
), d AS (SELECT DISTINCT * FROM td)
SELECT r.team, r.n_rows, d2.n_distinct
FROM (SELECT team, CAST(count(*) AS BIGINT) AS n_rows FROM td GROUP BY team) r
JOIN (SELECT team, CAST(count(*) AS BIGINT) AS n_distinct FROM d GROUP BY team) d2 ON d2.team = r.team
WHERE d2.n_distinct > 1
