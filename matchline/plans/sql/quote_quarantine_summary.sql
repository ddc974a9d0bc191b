-- Rows and distinct quotes failing each validation check of the quote feed.
WITH j AS (
  SELECT q.*, s.game_id AS known_game, b.book_id AS known_book
  FROM line_quotes q
  LEFT JOIN (SELECT DISTINCT CAST(game_id AS VARCHAR) AS game_id FROM schedules) s ON s.game_id = q.game_id
  LEFT JOIN (SELECT DISTINCT book_id FROM sportsbooks) b ON b.book_id = q.book_id
), f AS (
  SELECT quote_id, 'unknown_game' AS failed_check FROM j WHERE known_game IS NULL
  UNION ALL SELECT quote_id, 'unknown_book' FROM j WHERE known_book IS NULL
  UNION ALL SELECT quote_id, 'received_before_quoted' FROM j WHERE NOT COALESCE(received_at >= quoted_at, false)
  UNION ALL SELECT quote_id, 'spread_out_of_range' FROM j WHERE spread_home IS NOT NULL AND NOT (spread_home BETWEEN -60 AND 60)
  UNION ALL SELECT quote_id, 'total_out_of_range' FROM j WHERE total_points IS NOT NULL AND NOT (total_points BETWEEN 0 AND 200)
)
SELECT failed_check, count(*) AS n_rows, count(DISTINCT quote_id) AS n_quotes FROM f GROUP BY failed_check
