-- with prelude
, played AS (
  SELECT team, season, result,
         row_number() OVER (PARTITION BY team, season ORDER BY match_date, match_id) AS i
  FROM tm WHERE goals_for IS NOT NULL AND goals_against IS NOT NULL AND match_date IS NOT NULL
),
keyed AS (
  SELECT team, season,
         CASE WHEN result = 'win' THEN i - sum(CASE WHEN result = 'win' THEN 1 ELSE 0 END) OVER w END AS win_key,
         CASE WHEN result <> 'loss' THEN i - sum(CASE WHEN result <> 'loss' THEN 1 ELSE 0 END) OVER w END AS unbeaten_key,
         CASE WHEN result = 'loss' THEN i - sum(CASE WHEN result = 'loss' THEN 1 ELSE 0 END) OVER w END AS loss_key
  FROM played
  WINDOW w AS (PARTITION BY team, season ORDER BY i ROWS UNBOUNDED PRECEDING)
),
w_runs AS (SELECT team, season, max(n) AS m FROM (SELECT team, season, win_key, count(*) AS n FROM keyed WHERE win_key IS NOT NULL GROUP BY ALL) GROUP BY ALL),
u_runs AS (SELECT team, season, max(n) AS m FROM (SELECT team, season, unbeaten_key, count(*) AS n FROM keyed WHERE unbeaten_key IS NOT NULL GROUP BY ALL) GROUP BY ALL),
l_runs AS (SELECT team, season, max(n) AS m FROM (SELECT team, season, loss_key, count(*) AS n FROM keyed WHERE loss_key IS NOT NULL GROUP BY ALL) GROUP BY ALL),
ts AS (SELECT team, season, count(*) AS games FROM played GROUP BY ALL)
SELECT ts.team, ts.season, ts.games,
       coalesce(w.m, 0)::INT AS longest_win_run,
       coalesce(u.m, 0)::INT AS longest_unbeaten_run,
       coalesce(l.m, 0)::INT AS longest_loss_run
FROM ts
LEFT JOIN w_runs w ON ts.team = w.team AND ts.season = w.season
LEFT JOIN u_runs u ON ts.team = u.team AND ts.season = u.season
LEFT JOIN l_runs l ON ts.team = l.team AND ts.season = l.season
