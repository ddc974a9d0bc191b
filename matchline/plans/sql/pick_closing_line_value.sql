-- Points by which the market's spread moved towards each published pick between publication and the close.
WITH p AS (SELECT DISTINCT *, try_strptime(regexp_extract(file_name, '(\d{8}_\d{6})(\.\w+)?$', 1), '%Y%m%d_%H%M%S') AS published_at
           FROM published_picks),
u AS (SELECT DISTINCT game_id, book_id, quote_id, quoted_at, spread_home FROM line_quotes
      WHERE status = 'open' AND NOT in_play AND spread_home BETWEEN -60 AND 60),
b AS (SELECT p.pick_id, u.book_id, arg_max(u.spread_home, (u.quoted_at, u.quote_id)) AS s
      FROM p JOIN u ON u.game_id = p.game_id AND u.quoted_at <= p.published_at GROUP BY ALL),
pub AS (SELECT pick_id, median(s) AS published_spread FROM b GROUP BY pick_id),
c AS (SELECT game_id, book_id, arg_max(spread_home, (quoted_at, quote_id)) AS s FROM u GROUP BY ALL),
clo AS (SELECT game_id, median(s) AS closing_spread FROM c GROUP BY game_id)
SELECT p.pick_id, p.game_id, CAST(p.published_at AS TIMESTAMP) AS published_at, p.pred_winner, published_spread, closing_spread,
       CASE WHEN p.pred_winner = p.home_team THEN published_spread - closing_spread ELSE closing_spread - published_spread END AS line_value
FROM p LEFT JOIN pub USING (pick_id) LEFT JOIN clo ON clo.game_id = p.game_id
