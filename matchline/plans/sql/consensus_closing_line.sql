-- Median, range and population deviation of the books' closing spreads per game.
WITH u AS (
  SELECT DISTINCT * FROM line_quotes
  WHERE status = 'open' AND in_play = false AND spread_home IS NOT NULL AND spread_home BETWEEN -60 AND 60
), c AS (
  SELECT game_id, book_id, spread_home AS s FROM (
    SELECT *, row_number() OVER (PARTITION BY game_id, book_id ORDER BY quoted_at DESC, quote_id DESC) AS rn FROM u)
  WHERE rn = 1
)
SELECT game_id, count(*) AS n_books, median(s) AS consensus_spread, min(s) AS min_spread, max(s) AS max_spread,
       stddev_pop(s) AS spread_stddev
FROM c GROUP BY game_id
