-- with prelude
SELECT team, sum(goals_for)::DOUBLE / count(goals_for) AS avg_goals
FROM tm GROUP BY team ORDER BY avg_goals ASC NULLS LAST, team
