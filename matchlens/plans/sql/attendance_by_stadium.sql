-- with prelude
SELECT stadium, count(*)::BIGINT AS matches, sum(attendance)::DOUBLE / count(attendance) AS avg_attendance,
       max(attendance) AS max_attendance
FROM current WHERE stadium IS NOT NULL AND attendance > 0 GROUP BY stadium
