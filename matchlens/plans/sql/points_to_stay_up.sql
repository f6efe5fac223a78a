WITH side AS (
  SELECT country, tier, season, home_team AS team, home_goals AS gf, away_goals AS ga FROM pyramid_results
  UNION ALL SELECT country, tier, season, away_team, away_goals, home_goals FROM pyramid_results
),
total AS (
  SELECT country, tier, season, team, sum(CASE WHEN gf > ga THEN 3 WHEN gf = ga THEN 1 ELSE 0 END) AS points,
         (SELECT min(n.tier) FROM side n WHERE n.country = s.country AND n.team = s.team AND n.season = s.season + 1) AS next_tier
  FROM side s GROUP BY country, tier, season, team
)
SELECT country, tier, season, count(*) FILTER (WHERE next_tier > tier)::BIGINT AS relegated,
       max(points) FILTER (WHERE next_tier > tier)::BIGINT AS most_relegated, min(points) FILTER (WHERE next_tier <= tier)::BIGINT AS fewest_safe
FROM total GROUP BY country, tier, season HAVING relegated > 0
