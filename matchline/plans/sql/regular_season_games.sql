-- Regular-season rows of the schedule, columns unchanged.
SELECT game_id, season, week, home_team, away_team, home_score, away_score
FROM schedules
WHERE game_type = 'REG'
