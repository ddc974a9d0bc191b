-- Valid quotes (known game and book, received after quoted, plausible spread and total), one row per quote id.
WITH v AS (
  SELECT q.*, s.season
  FROM line_quotes q
  JOIN (SELECT CAST(game_id AS VARCHAR) AS game_id, season FROM schedules) s ON s.game_id = q.game_id
  WHERE q.book_id IN (SELECT book_id FROM sportsbooks)
    AND q.received_at >= q.quoted_at
    AND (q.spread_home IS NULL OR q.spread_home BETWEEN -60 AND 60)
    AND (q.total_points IS NULL OR q.total_points BETWEEN 0 AND 200)
)
SELECT DISTINCT quote_id, game_id, CAST(season AS INTEGER) AS season, book_id,
       CAST(quoted_at AS TIMESTAMP) AS quoted_at, CAST(received_at AS TIMESTAMP) AS received_at,
       in_play, status, spread_home, total_points, moneyline_home, moneyline_away
FROM v
