-- Every (game, problem) pair found by the schedule checks.
WITH tc AS (SELECT DISTINCT team_abbr AS team FROM teams WHERE team_abbr IS NOT NULL),
d AS (SELECT game_id, count(*) AS n FROM schedules GROUP BY game_id),
x AS (
  SELECT CAST(s.game_id AS VARCHAR) AS game_id,
    CASE WHEN COALESCE(
           CASE WHEN regexp_full_match(gameday, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(gameday, '%Y-%m-%d') END,
           CASE WHEN regexp_full_match(gameday, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(gameday, '%m/%d/%Y') END) IS NULL
         THEN 'bad_date' END AS i1,
    CASE WHEN isnan(home_score) OR isnan(away_score) THEN 'nan_score' END AS i2,
    CASE WHEN (home_score IS NULL OR isnan(home_score)) <> (away_score IS NULL OR isnan(away_score)) THEN 'one_score' END AS i3,
    CASE WHEN home_team = away_team THEN 'self_play' END AS i4,
    CASE WHEN home_team NOT IN (SELECT team FROM tc) OR away_team NOT IN (SELECT team FROM tc) THEN 'unknown_team' END AS i5,
    CASE WHEN d.n > 1 THEN 'duplicate_id' END AS i6
  FROM schedules s JOIN d ON d.game_id = s.game_id
)
SELECT DISTINCT game_id, issue FROM (
  SELECT game_id, i1 AS issue FROM x UNION ALL SELECT game_id, i2 FROM x UNION ALL SELECT game_id, i3 FROM x
  UNION ALL SELECT game_id, i4 FROM x UNION ALL SELECT game_id, i5 FROM x UNION ALL SELECT game_id, i6 FROM x)
WHERE issue IS NOT NULL
