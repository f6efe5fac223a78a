-- with prelude
, s AS (SELECT * FROM current WHERE home_goals IS NOT NULL AND away_goals IS NOT NULL)
SELECT home_goals, away_goals, count(*)::BIGINT AS matches,
       count(*)::DOUBLE / (SELECT count(*)::DOUBLE FROM s) AS share
FROM s GROUP BY home_goals, away_goals
