WITH picks AS (
  SELECT DISTINCT ON (pick_id) *,
         try_strptime(regexp_extract(file_name, '(\d{8}_\d{6})(\.\w+)?$', 1), '%Y%m%d_%H%M%S') AS published_at
  FROM published_picks
),
offers AS (
  SELECT p.pick_id, q.status, q.in_play,
         CASE WHEN p.pred_winner = p.home_team THEN q.moneyline_home ELSE q.moneyline_away END AS m,
         row_number() OVER (PARTITION BY p.pick_id, q.book_id ORDER BY q.quoted_at DESC, q.quote_id DESC) AS recency
  FROM picks p JOIN line_quotes q ON q.game_id = p.game_id AND q.quoted_at <= p.published_at
),
best AS (
  SELECT pick_id, max(CASE WHEN m > 0 THEN m / 100.0 ELSE 100.0 / -m END) AS gain
  FROM offers WHERE recency = 1 AND status = 'open' AND NOT in_play AND m <> 0 GROUP BY pick_id
),
games AS (
  SELECT game_id, home_score, away_score,
         coalesce(try_strptime(gameday, '%Y-%m-%d'), try_strptime(gameday, '%m/%d/%Y')) AS day,
         coalesce(try_cast(gametime AS TIME), TIME '00:00') AS start
  FROM schedules WHERE NOT isnan(home_score) AND NOT isnan(away_score)
),
bets AS (
  SELECT p.season, p.published_at, p.pick_id,
         CASE WHEN home_score = away_score THEN 0
              WHEN (home_score > away_score) = (p.pred_winner = p.home_team) THEN gain ELSE -1 END AS profit
  FROM picks p JOIN best USING (pick_id) JOIN games g USING (game_id)
  WHERE p.published_at < CAST(g.day AS DATE) + g.start
),
levels AS (
  SELECT *, sum(profit) OVER (PARTITION BY season ORDER BY published_at, pick_id) AS level FROM bets
),
falls AS (
  SELECT *, greatest(0, max(level) OVER (PARTITION BY season ORDER BY published_at, pick_id)) - level AS fall FROM levels
)
SELECT season, count(*) AS bets, count(*) FILTER (profit > 0) AS won, CAST(sum(profit) AS DOUBLE) AS profit,
       CAST(max(fall) AS DOUBLE) AS worst_fall
FROM falls GROUP BY season
