-- with prelude
, codes AS (SELECT DISTINCT code FROM competitions),
checked AS (
  SELECT r.match_id, r.updated_at,
         coalesce(ah.canonical, trim(r.home_team, {WS})) = coalesce(aw.canonical, trim(r.away_team, {WS})) AS same_team,
         (r.home_goals IS NULL) <> (r.away_goals IS NULL) AS half_score,
         r.home_goals < 0 OR r.away_goals < 0 AS negative_goals,
         r.attendance < 0 AS negative_attendance,
         r.match_round < 1 AS bad_round,
         r.home_position < 1 OR r.away_position < 1 AS bad_position,
         year(r.match_date) NOT IN (r.season, r.season + 1) AS date_outside_season,
         r.competition NOT IN (SELECT code FROM codes) AS unknown_competition
  FROM match_results r
  LEFT JOIN alias ah ON ah.alias = trim(r.home_team, {WS})
  LEFT JOIN alias aw ON aw.alias = trim(r.away_team, {WS})
)
SELECT DISTINCT match_id, updated_at, rule FROM (
  UNPIVOT checked ON same_team, half_score, negative_goals, negative_attendance, bad_round, bad_position,
                     date_outside_season, unknown_competition
  INTO NAME rule VALUE broken
) WHERE broken
