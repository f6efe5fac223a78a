-- with prelude
SELECT match_round, sum(attendance)::DOUBLE / count(attendance) AS avg_attendance
FROM tm WHERE team = (SELECT team FROM busiest) AND season = (SELECT season FROM busiest) AND attendance > 0
GROUP BY match_round ORDER BY match_round
