-- with prelude
SELECT match_round, sum(goals_for)::DOUBLE / count(goals_for) AS avg_goals
FROM tm WHERE team = (SELECT team FROM busiest) AND season = (SELECT season FROM busiest)
GROUP BY match_round ORDER BY match_round
