-- with prelude
, pts AS (SELECT code AS competition, any_value(points_win) AS pw, any_value(points_draw) AS pd FROM competitions GROUP BY code),
teams_t AS (SELECT DISTINCT competition, group_name, season, team FROM tm),
last_r AS (SELECT competition, group_name, season, max(match_round) AS last_round FROM tm GROUP BY competition, group_name, season),
grid AS (
  SELECT t.competition, t.group_name, t.season, t.team, unnest(generate_series(1, l.last_round)) AS match_round
  FROM teams_t t JOIN last_r l
    ON t.competition = l.competition AND t.group_name IS NOT DISTINCT FROM l.group_name AND t.season = l.season
),
per_round AS (
  SELECT competition, group_name, season, team, match_round,
         count(*) AS played,
         count(*) FILTER (WHERE result = 'win') AS won,
         count(*) FILTER (WHERE result = 'draw') AS drawn,
         count(*) FILTER (WHERE result = 'loss') AS lost,
         sum(goals_for) AS goals_for, sum(goals_against) AS goals_against
  FROM tm WHERE goals_for IS NOT NULL AND goals_against IS NOT NULL
  GROUP BY competition, group_name, season, team, match_round
),
running AS (
  SELECT g.competition, g.group_name, g.season, g.match_round, g.team,
         coalesce(sum(p.played) OVER w, 0)::BIGINT AS played,
         coalesce(sum(p.won) OVER w, 0)::BIGINT AS won,
         coalesce(sum(p.drawn) OVER w, 0)::BIGINT AS drawn,
         coalesce(sum(p.lost) OVER w, 0)::BIGINT AS lost,
         coalesce(sum(p.goals_for) OVER w, 0)::BIGINT AS goals_for,
         coalesce(sum(p.goals_against) OVER w, 0)::BIGINT AS goals_against
  FROM grid g LEFT JOIN per_round p
    ON g.competition = p.competition AND g.group_name IS NOT DISTINCT FROM p.group_name AND g.season = p.season
   AND g.team = p.team AND g.match_round = p.match_round
  WINDOW w AS (PARTITION BY g.competition, g.group_name, g.season, g.team ORDER BY g.match_round
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
scored_t AS (
  SELECT r.*, (r.won * coalesce(p.pw, 3) + r.drawn * coalesce(p.pd, 1))::BIGINT AS points
  FROM running r LEFT JOIN pts p ON r.competition = p.competition
)
SELECT competition, group_name, season, match_round, team, played, won, drawn, lost, goals_for, goals_against, points,
       row_number() OVER (PARTITION BY competition, group_name, season, match_round
                          ORDER BY points DESC, goals_for - goals_against DESC, goals_for DESC, team)::INT AS position
FROM scored_t
