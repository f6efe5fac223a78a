-- with prelude
, r AS (
  SELECT team, season, coach, match_date, match_id, result,
         goals_for IS NOT NULL AND goals_against IS NOT NULL AS is_scored,
         CASE WHEN lag(coach) OVER w IS NULL OR lag(coach) OVER w <> coach THEN 1 ELSE 0 END AS chg
  FROM tm WHERE coach IS NOT NULL AND match_date IS NOT NULL
  WINDOW w AS (PARTITION BY team, season ORDER BY match_date, match_id)
),
runs AS (
  SELECT *, sum(chg) OVER (PARTITION BY team, season ORDER BY match_date, match_id ROWS UNBOUNDED PRECEDING) AS run FROM r
),
numbered AS (
  SELECT *,
         row_number() OVER (PARTITION BY team, season, run, is_scored ORDER BY match_date, match_id) AS asc_n,
         row_number() OVER (PARTITION BY team, season, run, is_scored ORDER BY match_date DESC, match_id DESC) AS desc_n,
         CASE result WHEN 'win' THEN 3.0 WHEN 'draw' THEN 1.0 ELSE 0.0 END AS pts
  FROM runs
),
spells AS (
  SELECT team, season, run, any_value(coach) AS coach, min(match_date) AS first_date,
         avg(pts) FILTER (WHERE is_scored AND asc_n <= 5) AS ppg_first,
         avg(pts) FILTER (WHERE is_scored AND desc_n <= 5) AS ppg_last
  FROM numbered GROUP BY team, season, run
),
linked AS (
  SELECT *, lag(coach) OVER (PARTITION BY team, season ORDER BY run) AS old_coach,
            lag(ppg_last) OVER (PARTITION BY team, season ORDER BY run) AS ppg_before
  FROM spells
)
SELECT team, season, old_coach, coach AS new_coach, first_date AS change_date, ppg_before, ppg_first AS ppg_after
FROM linked WHERE run > 1
