-- Regular-season standings per division with a rank inside each division.
WITH s AS (
  SELECT CAST(game_id AS VARCHAR) AS game_id, league, CAST(season AS INTEGER) AS season, CAST(week AS INTEGER) AS week,
         game_type, home_team, away_team, gameday,
         CASE WHEN isnan(home_score) THEN NULL ELSE home_score END AS home_score,
         CASE WHEN isnan(away_score) THEN NULL ELSE away_score END AS away_score,
         CASE WHEN isnan(spread_line) THEN NULL ELSE spread_line END AS spread_line,
         CASE WHEN isnan(total_line) THEN NULL ELSE total_line END AS total_line
  FROM schedules
),
td AS (
  SELECT team_abbr AS team, team_conf AS conference, team_division AS division,
         CASE WHEN isnan(team_lat) THEN NULL ELSE team_lat END AS latitude,
         CASE WHEN isnan(team_lng) THEN NULL ELSE team_lng END AS longitude
  FROM teams WHERE team_abbr IS NOT NULL
), t AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY team ORDER BY conference ASC NULLS LAST, division ASC NULLS LAST,
                                                          latitude ASC NULLS LAST, longitude ASC NULLS LAST) AS rn
    FROM td) WHERE rn = 1
)
, l AS (
  SELECT season, home_team AS team, home_score AS pf, away_score AS pa FROM s WHERE game_type = 'REG' AND home_score IS NOT NULL AND away_score IS NOT NULL
  UNION ALL
  SELECT season, away_team, away_score, home_score FROM s WHERE game_type = 'REG' AND home_score IS NOT NULL AND away_score IS NOT NULL
), r AS (
  SELECT season, team,
         CAST(sum(CASE WHEN pf > pa THEN 1 ELSE 0 END) AS BIGINT) AS wins,
         CAST(sum(CASE WHEN pf < pa THEN 1 ELSE 0 END) AS BIGINT) AS losses,
         CAST(sum(CASE WHEN pf = pa THEN 1 ELSE 0 END) AS BIGINT) AS ties,
         sum(pf) AS points_for, sum(pa) AS points_against, count(*) AS games
  FROM l GROUP BY season, team
), rd AS (
  SELECT r.*, t.division, (wins + 0.5 * ties) / games AS win_pct FROM r LEFT JOIN t ON t.team = r.team
)
SELECT season, team, division, wins, losses, ties, points_for, points_against, win_pct,
       CAST(row_number() OVER (PARTITION BY season, division
                               ORDER BY win_pct DESC, points_for - points_against DESC, team ASC) AS INTEGER) AS division_rank
FROM rd
