-- Event time per game from gameday (ISO or month-first), with the synthetic
-- season/week fallback only when no row has a usable date.
WITH d AS (
  SELECT CAST(game_id AS VARCHAR) AS game_id, season, week,
         CAST(COALESCE(
           CASE WHEN regexp_full_match(gameday, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(gameday, '%Y-%m-%d') END,
           CASE WHEN regexp_full_match(gameday, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(gameday, '%m/%d/%Y') END
         ) AS TIMESTAMP) AS game_dt
  FROM schedules
)
SELECT game_id,
       CASE WHEN (SELECT count(game_dt) FROM d) = 0
            THEN CAST(make_date(season, 1, 1) + 7 * COALESCE(week, 0) AS TIMESTAMP)
            ELSE game_dt END AS game_dt
FROM d
