-- with prelude
, measured AS (
  SELECT 'avg_goals' AS metric, team AS name, avg(goals_for) AS value FROM tm GROUP BY team
  UNION ALL
  SELECT 'avg_attendance', team, avg(attendance) FROM tm WHERE attendance > 0 GROUP BY team
  UNION ALL
  SELECT 'wins', team, count(*) FROM tm WHERE result = 'win' GROUP BY team
  UNION ALL
  SELECT 'losses', team, count(*) FROM tm WHERE result = 'loss' GROUP BY team
  UNION ALL
  SELECT 'coach_wins', coach, count(*) FILTER (WHERE result = 'win') FROM tm
  WHERE coach IS NOT NULL GROUP BY coach HAVING count(*) >= 5
),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY metric ORDER BY CASE WHEN metric LIKE 'avg%' THEN value ELSE -value END ASC NULLS LAST, name
  )::INT AS rank
  FROM measured
)
SELECT metric, rank, name, value::DOUBLE AS value FROM ranked WHERE metric LIKE 'avg%' OR rank <= 10
