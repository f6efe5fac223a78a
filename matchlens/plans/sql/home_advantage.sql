-- with prelude
SELECT competition, season, count(*)::BIGINT AS matches,
       (count(*) FILTER (WHERE home_goals > away_goals))::DOUBLE / count(*) AS home_win_share,
       (count(*) FILTER (WHERE home_goals = away_goals))::DOUBLE / count(*) AS draw_share,
       (count(*) FILTER (WHERE home_goals < away_goals))::DOUBLE / count(*) AS away_win_share,
       sum(home_goals)::DOUBLE / count(home_goals) AS home_goals_avg,
       sum(away_goals)::DOUBLE / count(away_goals) AS away_goals_avg
FROM current WHERE home_goals IS NOT NULL AND away_goals IS NOT NULL
GROUP BY competition, season
