-- with prelude
SELECT match_id, competition, group_name, season, match_round, match_date, stadium, attendance, home_team, away_team,
       home_goals, away_goals, home_coach, away_coach, home_position, away_position, updated_at
FROM current
