-- with prelude
, played AS (
  SELECT match_id, team, season, match_date,
         CASE result WHEN 'win' THEN 3 WHEN 'draw' THEN 1 ELSE 0 END AS pts
  FROM tm WHERE goals_for IS NOT NULL AND goals_against IS NOT NULL AND match_date IS NOT NULL
)
SELECT match_id, team, season, match_date,
       (count(pts) OVER w)::INT AS form_games,
       (coalesce(sum(pts) OVER w, 0))::INT AS form_points
FROM played
WINDOW w AS (PARTITION BY team, season ORDER BY match_date, match_id ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
