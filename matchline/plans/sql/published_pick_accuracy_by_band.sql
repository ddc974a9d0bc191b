-- How often published picks won, per ten points of win probability, with corrected final scores.
WITH p AS (SELECT DISTINCT * FROM published_picks),
fin AS (SELECT game_id, arg_max(struct_pack(h := home_score, a := away_score), (event_ts, update_id)) AS f
        FROM schedule_updates WHERE status = 'final' GROUP BY game_id),
g AS (SELECT s.game_id, CASE WHEN fin.game_id IS NULL THEN s.home_score ELSE fin.f.h END AS h,
             CASE WHEN fin.game_id IS NULL THEN s.away_score ELSE fin.f.a END AS a
      FROM schedules s LEFT JOIN fin ON fin.game_id = s.game_id),
r AS (SELECT CAST(10 * least(floor(win_prob / 10), 9) AS INTEGER) AS band_low, win_prob,
             CASE WHEN pred_winner = home_team THEN h > a ELSE a > h END AS won
      FROM p JOIN g ON g.game_id = p.game_id WHERE h IS NOT NULL AND a IS NOT NULL AND NOT isnan(h) AND NOT isnan(a))
SELECT band_low, count(*) AS picks, count(*) FILTER (won) AS won, count(*) FILTER (won) / count(*) AS win_rate, avg(win_prob) AS mean_win_prob
FROM r GROUP BY band_low
