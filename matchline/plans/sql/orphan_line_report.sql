-- Betting-line ids matching no scheduled game, with a repaired id where one matches.
WITH ids AS (SELECT DISTINCT CAST(game_id AS VARCHAR) AS game_id FROM schedules),
o AS (SELECT CAST(game_id AS VARCHAR) AS game_id, count(*) AS n_rows FROM betting_lines
      WHERE game_id IS NOT NULL AND CAST(game_id AS VARCHAR) NOT IN (SELECT game_id FROM ids) GROUP BY 1),
c AS (SELECT *, CASE WHEN substr(upper(trim(game_id)), 5, 1) = '-'
                     THEN substr(upper(trim(game_id)), 1, 4) || '_' || substr(upper(trim(game_id)), 6)
                     ELSE upper(trim(game_id)) END AS cand FROM o)
SELECT c.game_id, c.n_rows, ids.game_id AS repaired_game_id FROM c LEFT JOIN ids ON ids.game_id = c.cand
