-- with prelude
, pts AS (SELECT code AS competition, any_value(points_win) AS pw, any_value(points_draw) AS pd FROM competitions GROUP BY code),
first_score AS (
  SELECT match_id, home_goals, away_goals FROM match_results
  QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY updated_at) = 1
),
sides AS (
  SELECT 'now' AS version, competition, group_name, season, team, goals_for AS gf, goals_against AS ga FROM tm
  UNION ALL
  SELECT 'first', competition, group_name, season, team,
         CASE side WHEN 'home' THEN f.home_goals ELSE f.away_goals END,
         CASE side WHEN 'home' THEN f.away_goals ELSE f.home_goals END
  FROM tm JOIN first_score f USING (match_id)
),
tally AS (
  SELECT version, s.competition, group_name, season, team,
         sum(CASE WHEN gf > ga THEN coalesce(pw, 3) WHEN gf = ga THEN coalesce(pd, 1) ELSE 0 END)::BIGINT AS points,
         coalesce(sum(gf - ga), 0) AS difference,
         coalesce(sum(gf) FILTER (WHERE ga IS NOT NULL), 0) AS scored
  FROM sides s LEFT JOIN pts USING (competition)
  GROUP BY version, s.competition, group_name, season, team
),
placed AS (
  SELECT *, row_number() OVER (PARTITION BY version, competition, group_name, season
                               ORDER BY points DESC, difference DESC, scored DESC, team)::INT AS position
  FROM tally
)
SELECT n.competition, n.group_name, n.season, n.team, f.points AS first_points, n.points, f.position AS first_position, n.position
FROM placed n JOIN placed f
  ON n.version = 'now' AND f.version = 'first' AND n.competition = f.competition
 AND n.group_name IS NOT DISTINCT FROM f.group_name AND n.season = f.season AND n.team = f.team
WHERE n.points <> f.points OR n.position <> f.position
