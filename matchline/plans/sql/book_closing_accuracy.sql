-- Mean absolute error of each book's closing spread against the final margin of played games.
WITH u AS (
  SELECT DISTINCT * FROM line_quotes
  WHERE status = 'open' AND in_play = false AND spread_home IS NOT NULL AND spread_home BETWEEN -60 AND 60
), c AS (
  SELECT game_id, book_id, spread_home AS s FROM (
    SELECT *, row_number() OVER (PARTITION BY game_id, book_id ORDER BY quoted_at DESC, quote_id DESC) AS rn FROM u)
  WHERE rn = 1
), p AS (
  SELECT c.book_id, c.s + g.home_score - g.away_score AS r
  FROM c JOIN schedules g ON CAST(g.game_id AS VARCHAR) = c.game_id
  WHERE g.home_score IS NOT NULL AND g.away_score IS NOT NULL AND NOT isnan(g.home_score) AND NOT isnan(g.away_score)
)
SELECT p.book_id, b.book_name, count(*) AS games, avg(abs(r)) AS mean_abs_error,
       avg(CASE WHEN r > 0 THEN 1.0 ELSE 0.0 END) AS home_cover_rate
FROM p LEFT JOIN sportsbooks b ON b.book_id = p.book_id
GROUP BY p.book_id, b.book_name
