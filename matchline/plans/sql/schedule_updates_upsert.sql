-- Schedule with the status feed applied: last status, last final score, last postponed date.
WITH u AS (SELECT DISTINCT update_id, game_id, event_ts, status, home_score, away_score, new_gameday FROM schedule_updates),
lastu AS (SELECT game_id, arg_max(status, (event_ts, update_id)) AS status FROM u GROUP BY game_id),
fin AS (SELECT game_id, arg_max(home_score, (event_ts, update_id)) AS hs, arg_max(away_score, (event_ts, update_id)) AS aws
        FROM u WHERE status = 'final' GROUP BY game_id),
post AS (SELECT game_id, arg_max(new_gameday, (event_ts, update_id)) AS nd FROM u WHERE status = 'postponed' GROUP BY game_id)
SELECT CAST(s.game_id AS VARCHAR) AS game_id, lastu.status,
       CASE WHEN fin.game_id IS NOT NULL THEN CAST(fin.hs AS DOUBLE)
            ELSE CASE WHEN isnan(s.home_score) THEN NULL ELSE s.home_score END END AS home_score,
       CASE WHEN fin.game_id IS NOT NULL THEN CAST(fin.aws AS DOUBLE)
            ELSE CASE WHEN isnan(s.away_score) THEN NULL ELSE s.away_score END END AS away_score,
       CASE WHEN post.game_id IS NOT NULL THEN post.nd ELSE s.gameday END AS gameday
FROM schedules s
LEFT JOIN lastu ON lastu.game_id = s.game_id
LEFT JOIN fin ON fin.game_id = s.game_id
LEFT JOIN post ON post.game_id = s.game_id
