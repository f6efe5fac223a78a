-- with prelude
SELECT team, season, sum(attendance)::DOUBLE / count(attendance) AS avg_attendance
FROM tm WHERE attendance > 0 GROUP BY team, season
