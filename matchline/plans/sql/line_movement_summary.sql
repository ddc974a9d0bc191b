-- First and last usable pre-game spread per game across all books.
WITH u AS (
  SELECT DISTINCT * FROM line_quotes
  WHERE status = 'open' AND in_play = false AND spread_home IS NOT NULL AND spread_home BETWEEN -60 AND 60
), f AS (
  SELECT game_id,
         first(spread_home ORDER BY quoted_at ASC, quote_id ASC) AS o,
         first(spread_home ORDER BY quoted_at DESC, quote_id DESC) AS c,
         count(DISTINCT quote_id) AS n_quotes, count(DISTINCT book_id) AS n_books
  FROM u GROUP BY game_id
)
SELECT game_id, o AS opening_spread, c AS closing_spread, c - o AS spread_move, n_quotes, n_books FROM f
