-- Five biggest outright underdog wins per season in played REG and POST games.
WITH s AS (
  SELECT CAST(game_id AS VARCHAR) AS game_id, league, CAST(season AS INTEGER) AS season, CAST(week AS INTEGER) AS week,
         game_type, home_team, away_team, gameday,
         CASE WHEN isnan(home_score) THEN NULL ELSE home_score END AS home_score,
         CASE WHEN isnan(away_score) THEN NULL ELSE away_score END AS away_score,
         CASE WHEN isnan(spread_line) THEN NULL ELSE spread_line END AS spread_line,
         CASE WHEN isnan(total_line) THEN NULL ELSE total_line END AS total_line
  FROM schedules
),
lo AS (
  SELECT game_id, spread_line, total_close FROM (
    SELECT CAST(game_id AS VARCHAR) AS game_id,
           CASE WHEN isnan(spread_close) THEN NULL ELSE spread_close END AS spread_line,
           CASE WHEN isnan(total_close) THEN NULL ELSE total_close END AS total_close,
           row_number() OVER (PARTITION BY game_id
                              ORDER BY updated_at DESC NULLS LAST,
                                       CASE WHEN isnan(spread_close) THEN NULL ELSE spread_close END ASC NULLS LAST,
                                       team_favorite_id ASC NULLS LAST) AS rn
    FROM betting_lines WHERE game_id IS NOT NULL) WHERE rn = 1
), sl AS (
  SELECT s.*, COALESCE(lo.spread_line, s.spread_line) AS spread, COALESCE(lo.total_close, s.total_line) AS total
  FROM s LEFT JOIN lo ON lo.game_id = s.game_id
)
, u AS (
  SELECT season, game_id, CASE WHEN spread > 0 THEN home_team ELSE away_team END AS underdog, spread,
         abs(home_score - away_score) AS margin
  FROM sl WHERE game_type IN ('REG', 'POST') AND home_score IS NOT NULL AND away_score IS NOT NULL AND spread IS NOT NULL AND spread <> 0
    AND ((spread > 0 AND home_score > away_score) OR (spread < 0 AND away_score > home_score))
), r AS (
  SELECT *, row_number() OVER (PARTITION BY season ORDER BY abs(spread) DESC, margin DESC, game_id ASC) AS upset_rank FROM u
)
SELECT season, CAST(upset_rank AS INTEGER) AS upset_rank, game_id, underdog, spread, margin FROM r WHERE upset_rank <= 5
