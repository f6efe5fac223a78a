-- with prelude
SELECT season, sum(attendance)::DOUBLE / count(attendance) AS avg_attendance
FROM tm WHERE team = (SELECT team FROM busiest) AND attendance > 0 GROUP BY season ORDER BY season
