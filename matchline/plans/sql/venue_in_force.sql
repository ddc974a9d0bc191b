-- Each side's venue: the newest row not newer than the game's season, else the earliest one.
WITH v AS (
  SELECT DISTINCT team_abbr AS team, COALESCE(first_season, -1000000000) AS since,
         CASE WHEN isnan(team_lat) THEN NULL ELSE team_lat END AS lat,
         CASE WHEN isnan(team_lng) THEN NULL ELSE team_lng END AS lng
  FROM teams
), sides AS (
  SELECT game_id, season, 'home' AS side, home_team AS team FROM schedules WHERE game_type = 'REG'
  UNION ALL
  SELECT game_id, season, 'away', away_team FROM schedules WHERE game_type = 'REG'
), placed AS (
  SELECT s.game_id, s.season, s.side, v.lat, v.lng,
         row_number() OVER (PARTITION BY s.game_id, s.side ORDER BY
           CASE WHEN v.since <= s.season THEN 0 ELSE 1 END,
           CASE WHEN v.since <= s.season THEN -v.since ELSE v.since END,
           v.lat ASC NULLS LAST, v.lng ASC NULLS LAST) AS place
  FROM sides s LEFT JOIN v ON v.team = s.team
), g AS (
  SELECT game_id, season,
         max(lat) FILTER (side = 'home') AS home_latitude, max(lng) FILTER (side = 'home') AS home_longitude,
         max(lat) FILTER (side = 'away') AS away_latitude, max(lng) FILTER (side = 'away') AS away_longitude
  FROM placed WHERE place = 1 GROUP BY game_id, season
)
SELECT CAST(game_id AS VARCHAR) AS game_id, CAST(season AS INTEGER) AS season, home_latitude, home_longitude, away_latitude, away_longitude,
       COALESCE(2 * 6371.0 * asin(sqrt(least(1.0,
         pow(sin((radians(home_latitude) - radians(away_latitude)) / 2), 2)
         + cos(radians(away_latitude)) * cos(radians(home_latitude)) * pow(sin((radians(home_longitude) - radians(away_longitude)) / 2), 2)
       ))) * CASE WHEN home_latitude + home_longitude + away_latitude + away_longitude IS NULL THEN NULL ELSE 1 END, 0.0) AS away_travel_km
FROM g
