-- with prelude
, rec AS (
  SELECT coach, count(*)::BIGINT AS games,
         count(*) FILTER (WHERE result = 'win')::BIGINT AS wins,
         (count(*) FILTER (WHERE result = 'win'))::DOUBLE / count(*)::DOUBLE * 100.0 AS win_pct
  FROM tm WHERE coach IS NOT NULL GROUP BY coach
),
ranked AS (
  SELECT *, row_number() OVER (ORDER BY wins DESC, coach)::INT AS rank FROM rec WHERE games >= 5
)
SELECT coach, games, wins, win_pct, printf('%.1f%%', win_pct) AS win_pct_label, rank, rank <= 10 AS top_ten FROM ranked
