-- with prelude
SELECT match_id, home_team AS team, competition, group_name, season, match_round, home_position AS position
FROM cm WHERE home_position IS NOT NULL
UNION ALL
SELECT match_id, away_team, competition, group_name, season, match_round, away_position
FROM cm WHERE away_position IS NOT NULL
