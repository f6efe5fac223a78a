-- with prelude
, pts AS (SELECT code AS competition, any_value(points_win) AS pw, any_value(points_draw) AS pd FROM competitions GROUP BY code),
tally AS (
  SELECT team, competition, group_name, season,
         count(*)::BIGINT AS games,
         count(*) FILTER (WHERE result = 'win')::BIGINT AS wins,
         count(*) FILTER (WHERE result = 'draw')::BIGINT AS draws,
         count(*) FILTER (WHERE result = 'loss')::BIGINT AS losses,
         sum(goals_for)::BIGINT AS goals_for, sum(goals_against)::BIGINT AS goals_against
  FROM tm WHERE goals_for IS NOT NULL AND goals_against IS NOT NULL
  GROUP BY team, competition, group_name, season
)
SELECT t.team, t.competition, t.group_name, t.season, t.games, t.wins, t.draws, t.losses, t.goals_for, t.goals_against,
       (t.wins * coalesce(p.pw, 3) + t.draws * coalesce(p.pd, 1))::BIGINT AS points
FROM tally t LEFT JOIN pts p ON t.competition = p.competition
