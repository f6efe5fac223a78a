WITH current AS (
  SELECT * FROM match_results
  QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY updated_at DESC) = 1
)
SELECT competition, group_name, season, match_round, count(*)::BIGINT AS matches,
       count(*) FILTER (WHERE home_goals IS NOT NULL AND away_goals IS NOT NULL)::BIGINT AS scored,
       coalesce(sum(home_goals + away_goals) FILTER (WHERE home_goals IS NOT NULL AND away_goals IS NOT NULL), 0)::BIGINT AS goals
FROM current GROUP BY competition, group_name, season, match_round
