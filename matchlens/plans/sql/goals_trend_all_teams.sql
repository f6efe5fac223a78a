-- with prelude
SELECT team, season, sum(goals_for)::DOUBLE / count(goals_for) AS avg_goals FROM tm GROUP BY team, season
