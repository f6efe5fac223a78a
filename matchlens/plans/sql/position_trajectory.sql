-- with prelude
, own AS (
  SELECT match_id, match_round,
         CASE WHEN home_team = (SELECT team FROM busiest) THEN home_position ELSE away_position END AS position
  FROM cm
  WHERE season = (SELECT season FROM busiest)
    AND (home_team = (SELECT team FROM busiest) OR away_team = (SELECT team FROM busiest))
)
SELECT match_id, match_round, position FROM own WHERE position IS NOT NULL ORDER BY match_round, match_id
