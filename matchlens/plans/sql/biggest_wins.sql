-- with prelude
, ranked AS (
  SELECT *, abs(home_goals - away_goals)::INT AS margin,
         row_number() OVER (PARTITION BY competition
                            ORDER BY abs(home_goals - away_goals) DESC, home_goals + away_goals DESC,
                                     match_date ASC NULLS LAST, match_id)::INT AS rank
  FROM cm WHERE home_goals IS NOT NULL AND away_goals IS NOT NULL
)
SELECT competition, rank, match_id, season, home_team, away_team, home_goals, away_goals, margin
FROM ranked WHERE rank <= 10
