-- Kilometres each team travels to its regular-season away games, per season.
WITH s AS (
  SELECT CAST(game_id AS VARCHAR) AS game_id, league, CAST(season AS INTEGER) AS season, CAST(week AS INTEGER) AS week,
         game_type, home_team, away_team, gameday,
         CASE WHEN isnan(home_score) THEN NULL ELSE home_score END AS home_score,
         CASE WHEN isnan(away_score) THEN NULL ELSE away_score END AS away_score,
         CASE WHEN isnan(spread_line) THEN NULL ELSE spread_line END AS spread_line,
         CASE WHEN isnan(total_line) THEN NULL ELSE total_line END AS total_line
  FROM schedules
),
td AS (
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
, j AS (
  SELECT s.season, s.away_team AS team, a.latitude AS al, a.longitude AS ag, h.latitude AS hl, h.longitude AS hg
  FROM s LEFT JOIN t h ON h.team = s.home_team LEFT JOIN t a ON a.team = s.away_team
  WHERE s.game_type = 'REG'
), k AS (
  SELECT *, pow(sin((radians(hl) - radians(al)) / 2), 2) + cos(radians(al)) * cos(radians(hl)) * pow(sin((radians(hg) - radians(ag)) / 2), 2) AS hav FROM j
)
SELECT season, team, count(*) AS away_games,
       sum(COALESCE(2 * 6371.0 * asin(sqrt(CASE WHEN hav > 1 THEN 1.0 ELSE hav END)), 0.0)) AS travel_km,
       CAST(sum(CASE WHEN al IS NULL OR ag IS NULL OR hl IS NULL OR hg IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS unknown_games
FROM k GROUP BY season, team
