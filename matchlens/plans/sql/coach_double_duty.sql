-- with prelude
, r AS (
  SELECT team, coach, match_date, match_id, lag(coach) OVER w IS DISTINCT FROM coach AS begins
  FROM tm WHERE coach IS NOT NULL AND match_date IS NOT NULL
  WINDOW w AS (PARTITION BY team ORDER BY match_date, match_id)
),
numbered AS (SELECT *, sum(begins::INT) OVER (PARTITION BY team ORDER BY match_date, match_id ROWS UNBOUNDED PRECEDING) AS run FROM r),
spell AS (SELECT team, any_value(coach) AS coach, min(match_date) AS first_date, max(match_date) AS last_date FROM numbered GROUP BY team, run),
day AS (SELECT DISTINCT coach, team, unnest(generate_series(first_date, last_date, INTERVAL 1 DAY))::DATE AS d FROM spell)
SELECT a.coach, a.team AS team_a, b.team AS team_b, min(a.d) AS first_day, max(a.d) AS last_day, count(*)::BIGINT AS days
FROM day a JOIN day b ON a.coach = b.coach AND a.d = b.d AND a.team < b.team
GROUP BY a.coach, a.team, b.team
