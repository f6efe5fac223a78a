-- with prelude
SELECT season, sum(goals_for)::DOUBLE / count(goals_for) AS avg_goals
FROM tm WHERE team = (SELECT team FROM busiest) GROUP BY season ORDER BY season
