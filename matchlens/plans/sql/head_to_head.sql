-- with prelude
, pairs AS (
  SELECT least(home_team, away_team) AS team_a, greatest(home_team, away_team) AS team_b,
         CASE WHEN home_team < away_team THEN home_goals ELSE away_goals END AS ga,
         CASE WHEN home_team < away_team THEN away_goals ELSE home_goals END AS gb
  FROM cm WHERE home_goals IS NOT NULL AND away_goals IS NOT NULL AND home_team <> away_team
)
SELECT team_a, team_b, count(*)::BIGINT AS games,
       count(*) FILTER (WHERE ga > gb)::BIGINT AS team_a_wins,
       count(*) FILTER (WHERE ga = gb)::BIGINT AS draws,
       count(*) FILTER (WHERE ga < gb)::BIGINT AS team_b_wins,
       sum(ga)::BIGINT AS team_a_goals, sum(gb)::BIGINT AS team_b_goals
FROM pairs GROUP BY team_a, team_b
