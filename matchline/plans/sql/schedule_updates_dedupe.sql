-- One row per update id: the earliest-arriving copy.
SELECT update_id, game_id, CAST(event_ts AS TIMESTAMP) AS event_ts, CAST(received_at AS TIMESTAMP) AS received_at,
       status, period, home_score, away_score, new_gameday, source
FROM (SELECT *, row_number() OVER (PARTITION BY update_id ORDER BY received_at) AS rn FROM schedule_updates)
WHERE rn = 1
