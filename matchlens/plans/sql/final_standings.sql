-- with prelude
, pts AS (SELECT code AS competition, any_value(points_win) AS pw, any_value(points_draw) AS pd FROM competitions GROUP BY code),
teams_t AS (SELECT DISTINCT competition, group_name, season, team FROM tm),
tally AS (
  SELECT competition, group_name, season, team,
         count(*) AS played,
         count(*) FILTER (WHERE result = 'win') AS won,
         count(*) FILTER (WHERE result = 'draw') AS drawn,
         count(*) FILTER (WHERE result = 'loss') AS lost,
         sum(goals_for) AS goals_for, sum(goals_against) AS goals_against
  FROM tm WHERE goals_for IS NOT NULL AND goals_against IS NOT NULL
  GROUP BY competition, group_name, season, team
),
filled AS (
  SELECT t.competition, t.group_name, t.season, t.team,
         coalesce(a.played, 0)::BIGINT AS played, coalesce(a.won, 0)::BIGINT AS won,
         coalesce(a.drawn, 0)::BIGINT AS drawn, coalesce(a.lost, 0)::BIGINT AS lost,
         coalesce(a.goals_for, 0)::BIGINT AS goals_for, coalesce(a.goals_against, 0)::BIGINT AS goals_against
  FROM teams_t t LEFT JOIN tally a
    ON t.competition = a.competition AND t.group_name IS NOT DISTINCT FROM a.group_name AND t.season = a.season
   AND t.team = a.team
),
scored_t AS (
  SELECT f.*, (f.won * coalesce(p.pw, 3) + f.drawn * coalesce(p.pd, 1))::BIGINT AS points
  FROM filled f LEFT JOIN pts p ON f.competition = p.competition
)
SELECT competition, group_name, season, team, played, won, drawn, lost, goals_for, goals_against, points,
       row_number() OVER (PARTITION BY competition, group_name, season
                          ORDER BY points DESC, goals_for - goals_against DESC, goals_for DESC, team)::INT AS position
FROM scored_t
