WITH per_match AS (
  SELECT match_id, min(updated_at) AS first_at,
         arg_max(struct_pack(competition := competition, season := season, match_date := match_date), updated_at) AS v
  FROM match_results GROUP BY match_id
),
d AS (
  SELECT v.competition AS competition, v.season AS season,
         floor((epoch(first_at) - epoch(v.match_date::TIMESTAMP)) / 86400)::INT AS delay
  FROM per_match
)
SELECT competition, season, count(*)::BIGINT AS matches, count(delay)::BIGINT AS dated,
       count(*) FILTER (WHERE delay > 7)::BIGINT AS late, max(delay) AS max_delay_days
FROM d GROUP BY competition, season
