-- Each book's last usable pre-game quote per game (latest quoted_at, then greatest quote_id).
WITH u AS (
  SELECT DISTINCT * FROM line_quotes
  WHERE status = 'open' AND in_play = false AND spread_home IS NOT NULL AND spread_home BETWEEN -60 AND 60
)
SELECT game_id, book_id, closing_spread, closing_total, closing_at FROM (
  SELECT game_id, book_id, spread_home AS closing_spread, total_points AS closing_total,
         CAST(quoted_at AS TIMESTAMP) AS closing_at,
         row_number() OVER (PARTITION BY game_id, book_id ORDER BY quoted_at DESC, quote_id DESC) AS rn
  FROM u) WHERE rn = 1
