-- with prelude
, pts AS (SELECT code AS competition, any_value(points_win) AS pw, any_value(points_draw) AS pd FROM competitions GROUP BY code),
version AS (
  SELECT v.competition, v.group_name, v.season, coalesce(ah.canonical, trim(v.home_team, {WS})) AS home, coalesce(aw.canonical, trim(v.away_team, {WS})) AS away,
         v.home_goals AS hg, v.away_goals AS ag, v.updated_at AS since,
         lead(v.updated_at) OVER (PARTITION BY v.match_id ORDER BY v.updated_at) AS until
  FROM (SELECT * FROM match_results QUALIFY row_number() OVER (PARTITION BY match_id, updated_at) = 1) v
  LEFT JOIN alias ah ON ah.alias = trim(v.home_team, {WS})
  LEFT JOIN alias aw ON aw.alias = trim(v.away_team, {WS})
),
moment AS (
  SELECT competition, group_name, season, since AS t FROM version
  UNION SELECT competition, group_name, season, until FROM version WHERE until IS NOT NULL
),
known AS (
  SELECT m.competition, m.group_name, m.season, m.t, unnest([{'team': home, 'gf': hg, 'ga': ag}, {'team': away, 'gf': ag, 'ga': hg}], recursive := true)
  FROM moment m JOIN version v ON m.competition = v.competition AND m.group_name IS NOT DISTINCT FROM v.group_name AND m.season = v.season
   AND v.since <= m.t AND (v.until IS NULL OR v.until > m.t)
),
total AS (
  SELECT competition, group_name, season, t, team, count(gf + ga) AS played,
         coalesce(sum(gf) FILTER (WHERE ga IS NOT NULL), 0)::BIGINT AS goals_for, coalesce(sum(ga) FILTER (WHERE gf IS NOT NULL), 0)::BIGINT AS goals_against,
         sum(CASE WHEN gf > ga THEN coalesce(pw, 3) WHEN gf = ga THEN coalesce(pd, 1) ELSE 0 END)::BIGINT AS points
  FROM known LEFT JOIN pts USING (competition) GROUP BY competition, group_name, season, t, team
),
placed AS (
  SELECT *, row_number() OVER (PARTITION BY competition, group_name, season, t ORDER BY points DESC, goals_for - goals_against DESC, goals_for DESC, team)::INT AS position
  FROM total
),
numbered AS (SELECT *, row_number() OVER (PARTITION BY competition, group_name, season ORDER BY t) AS k FROM moment),
spell AS (
  SELECT p.*, n.k, row_number() OVER (PARTITION BY p.competition, p.group_name, p.season, team, played, goals_for, goals_against, points, position ORDER BY n.k) AS i
  FROM placed p JOIN numbered n ON p.competition = n.competition AND p.group_name IS NOT DISTINCT FROM n.group_name AND p.season = n.season AND p.t = n.t
)
SELECT s.competition, s.group_name, s.season, team, min(s.t) AS valid_from, any_value(n.t) AS valid_to, played, goals_for, goals_against, points, position
FROM (SELECT *, max(k) OVER (PARTITION BY competition, group_name, season, team, played, goals_for, goals_against, points, position, k - i) AS last FROM spell) s
LEFT JOIN numbered n ON s.competition = n.competition AND s.group_name IS NOT DISTINCT FROM n.group_name AND s.season = n.season AND n.k = s.last + 1
GROUP BY s.competition, s.group_name, s.season, team, played, goals_for, goals_against, points, position, s.k - i
