-- The ten games with the most distinct quote ids.
SELECT CAST(quote_rank AS INTEGER) AS quote_rank, game_id, n_quotes FROM (
  SELECT game_id, n_quotes, row_number() OVER (ORDER BY n_quotes DESC, game_id ASC) AS quote_rank
  FROM (SELECT game_id, count(DISTINCT quote_id) AS n_quotes FROM line_quotes GROUP BY game_id))
WHERE quote_rank <= 10
