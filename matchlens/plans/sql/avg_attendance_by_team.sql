-- with prelude
SELECT team, sum(attendance)::DOUBLE / count(attendance) AS avg_attendance
FROM tm WHERE attendance > 0 GROUP BY team ORDER BY avg_attendance, team
