-- with prelude
, pairs AS (
  SELECT team, coach, count(*) AS games,
         count(*) FILTER (WHERE result = 'win') AS wins, count(*) FILTER (WHERE result = 'draw') AS draws,
         count(*) FILTER (WHERE result = 'loss') AS losses,
         coalesce(sum(goals_for), 0)::BIGINT AS goals_for, coalesce(sum(goals_against), 0)::BIGINT AS goals_against,
         count(*) FILTER (WHERE side = 'home') AS home, count(*) FILTER (WHERE side = 'away') AS away
  FROM tm WHERE coach IS NOT NULL GROUP BY team, coach
),
careers AS (
  SELECT coach, count(*) AS games,
         count(*) FILTER (WHERE result = 'win') AS wins, count(*) FILTER (WHERE result = 'draw') AS draws,
         count(*) FILTER (WHERE result = 'loss') AS losses,
         coalesce(sum(goals_for), 0)::BIGINT AS goals_for, coalesce(sum(goals_against), 0)::BIGINT AS goals_against
  FROM tm WHERE coach IS NOT NULL GROUP BY coach
)
SELECT 'team_coach_splits' AS report, team, coach, 'home' AS missing, games, wins, draws, losses, goals_for, goals_against
FROM pairs WHERE home = 0
UNION ALL
SELECT 'team_coach_splits', team, coach, 'away', games, wins, draws, losses, goals_for, goals_against FROM pairs WHERE away = 0
UNION ALL
SELECT 'coach_totals', NULL, coach, 'win', games, wins, draws, losses, goals_for, goals_against FROM careers WHERE wins = 0
UNION ALL
SELECT 'coach_totals', NULL, coach, 'loss', games, wins, draws, losses, goals_for, goals_against FROM careers WHERE losses = 0
