-- Regular-season games of season 2025, week 10.
SELECT game_id, season, week, home_team, away_team, gameday
FROM schedules
WHERE season = 2025 AND week = 10 AND game_type = 'REG'
