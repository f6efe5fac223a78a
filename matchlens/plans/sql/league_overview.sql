-- with prelude
, per_team AS (
  SELECT team,
         sum(goals_for)::DOUBLE / count(goals_for) AS avg_goals,
         sum(attendance) FILTER (WHERE attendance > 0)::DOUBLE / count(attendance) FILTER (WHERE attendance > 0) AS avg_attendance,
         count(*) FILTER (WHERE result = 'win')::DOUBLE AS wins,
         count(*) FILTER (WHERE result = 'loss')::DOUBLE AS losses,
         count(*) FILTER (WHERE attendance > 0) AS crowd_rows
  FROM tm GROUP BY team
),
ranked AS (
  SELECT 'avg_goals' AS metric, row_number() OVER (ORDER BY avg_goals ASC NULLS LAST, team) AS r, team, avg_goals AS value FROM per_team
  UNION ALL
  SELECT 'avg_attendance', row_number() OVER (ORDER BY avg_attendance, team), team, avg_attendance FROM per_team WHERE crowd_rows > 0
  UNION ALL
  SELECT 'wins', row_number() OVER (ORDER BY wins DESC, team), team, wins FROM per_team WHERE wins > 0
  UNION ALL
  SELECT 'losses', row_number() OVER (ORDER BY losses DESC, team), team, losses FROM per_team WHERE losses > 0
)
SELECT metric, r::INT AS rank, team, value FROM ranked WHERE metric IN ('avg_goals', 'avg_attendance') OR r <= 10
