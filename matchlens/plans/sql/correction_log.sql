WITH versions AS (
  SELECT match_id, updated_at, any_value(home_goals) AS hg, any_value(away_goals) AS ag, any_value(attendance) AS att
  FROM match_results GROUP BY match_id, updated_at
),
per_match AS (
  SELECT match_id, count(*)::BIGINT AS versions, min(updated_at) AS first_updated_at, max(updated_at) AS last_updated_at,
         arg_min(struct_pack(hg := hg, ag := ag, att := att), updated_at) AS f,
         arg_max(struct_pack(hg := hg, ag := ag, att := att), updated_at) AS l
  FROM versions GROUP BY match_id
)
SELECT match_id, versions, first_updated_at, last_updated_at,
       (f.hg IS DISTINCT FROM l.hg) OR (f.ag IS DISTINCT FROM l.ag) AS score_changed,
       f.att IS DISTINCT FROM l.att AS attendance_changed
FROM per_match WHERE versions >= 2
