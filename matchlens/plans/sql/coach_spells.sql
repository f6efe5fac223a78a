-- with prelude
, r AS (
  SELECT team, coach, match_date, match_id, result,
         CASE WHEN lag(coach) OVER w IS NULL OR lag(coach) OVER w <> coach THEN 1 ELSE 0 END AS chg
  FROM tm WHERE coach IS NOT NULL AND match_date IS NOT NULL
  WINDOW w AS (PARTITION BY team ORDER BY match_date, match_id)
),
runs AS (
  SELECT *, sum(chg) OVER (PARTITION BY team ORDER BY match_date, match_id ROWS UNBOUNDED PRECEDING) AS run FROM r
)
SELECT team, any_value(coach) AS coach, min(match_date) AS first_date, max(match_date) AS last_date,
       count(*)::BIGINT AS games,
       count(*) FILTER (WHERE result = 'win')::BIGINT AS wins,
       count(*) FILTER (WHERE result = 'draw')::BIGINT AS draws,
       count(*) FILTER (WHERE result = 'loss')::BIGINT AS losses
FROM runs GROUP BY team, run
