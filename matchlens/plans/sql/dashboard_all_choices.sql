-- with prelude
, chosen AS (
  SELECT s.season, d.side, tm.team, tm.coach, tm.goals_for, tm.attendance, tm.result
  FROM tm
  JOIN (SELECT DISTINCT season FROM tm UNION ALL SELECT NULL) s ON s.season IS NULL OR s.season = tm.season
  JOIN (VALUES ('home'), ('away'), ('both')) d(side) ON d.side IN ('both', tm.side)
),
measured AS (
  SELECT season, side, 'avg_goals' AS metric, team AS name, avg(goals_for) AS value FROM chosen GROUP BY season, side, team
  UNION ALL
  SELECT season, side, 'avg_attendance', team, avg(attendance) FROM chosen WHERE attendance > 0 GROUP BY season, side, team
  UNION ALL
  SELECT season, side, 'wins', team, count(*) FROM chosen WHERE result = 'win' GROUP BY season, side, team
  UNION ALL
  SELECT season, side, 'losses', team, count(*) FROM chosen WHERE result = 'loss' GROUP BY season, side, team
  UNION ALL
  SELECT season, side, 'coach_wins', coach, count(*) FILTER (WHERE result = 'win') FROM chosen
  WHERE coach IS NOT NULL GROUP BY season, side, coach HAVING count(*) >= 5
),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY season, side, metric
    ORDER BY CASE WHEN metric LIKE 'avg%' THEN value ELSE -value END ASC NULLS LAST, name
  )::INT AS rank
  FROM measured
)
SELECT season, side, metric, rank, name, value::DOUBLE AS value FROM ranked WHERE metric NOT IN ('wins', 'losses') OR rank <= 10
