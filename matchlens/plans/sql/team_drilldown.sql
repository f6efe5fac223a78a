-- with prelude
, rows_t AS (SELECT * FROM tm WHERE team = (SELECT team FROM busiest))
SELECT 'goals' AS series, season AS period, NULL::BIGINT AS match_id, sum(goals_for)::DOUBLE / count(goals_for) AS value
FROM rows_t GROUP BY season
UNION ALL
SELECT 'attendance', season, NULL::BIGINT, sum(attendance)::DOUBLE / count(attendance)
FROM rows_t WHERE attendance > 0 GROUP BY season
