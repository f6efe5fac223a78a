WITH lines AS (
  SELECT file_name, line_number, line, regexp_replace(line, '\r$', '') AS t FROM match_feed_lines
),
headers AS (
  SELECT file_name AS hf, list_transform(regexp_extract_all(',' || regexp_replace(t, '^' || chr(65279), ''), ',("(?:[^"]|"")*"|[^,"]*)', 1),
                        lambda v: CASE WHEN length(v) >= 2 AND starts_with(v, '"') AND ends_with(v, '"')
                                  THEN replace(substring(v, 2, length(v) - 2), '""', '"') ELSE v END) AS h
  FROM lines WHERE line_number = 1
),
data AS (
  SELECT l.file_name, l.line_number, l.line, hd.h, list_transform(regexp_extract_all(',' || l.t, ',("(?:[^"]|"")*"|[^,"]*)', 1),
                        lambda v: CASE WHEN length(v) >= 2 AND starts_with(v, '"') AND ends_with(v, '"')
                                  THEN replace(substring(v, 2, length(v) - 2), '""', '"') ELSE v END) AS f
  FROM lines l LEFT JOIN headers hd ON hd.hf = l.file_name
  WHERE l.line_number > 1 AND l.t <> ''
),
raw AS (
  SELECT file_name, line_number, line, h, f,
         CASE WHEN list_position(h, 'match_id') > 0 THEN nullif(f[list_position(h, 'match_id')], '') END AS r_match_id,
         CASE WHEN list_position(h, 'competition') > 0 THEN nullif(f[list_position(h, 'competition')], '') END AS r_competition,
         CASE WHEN list_position(h, 'group_name') > 0 THEN nullif(f[list_position(h, 'group_name')], '') END AS r_group_name,
         CASE WHEN list_position(h, 'season') > 0 THEN nullif(f[list_position(h, 'season')], '') END AS r_season,
         CASE WHEN list_position(h, 'match_round') > 0 THEN nullif(f[list_position(h, 'match_round')], '') END AS r_match_round,
         CASE WHEN list_position(h, 'match_date') > 0 THEN nullif(f[list_position(h, 'match_date')], '') END AS r_match_date,
         CASE WHEN list_position(h, 'stadium') > 0 THEN nullif(f[list_position(h, 'stadium')], '') END AS r_stadium,
         CASE WHEN list_position(h, 'attendance') > 0 THEN nullif(f[list_position(h, 'attendance')], '') END AS r_attendance,
         CASE WHEN list_position(h, 'home_team') > 0 THEN nullif(f[list_position(h, 'home_team')], '') END AS r_home_team,
         CASE WHEN list_position(h, 'away_team') > 0 THEN nullif(f[list_position(h, 'away_team')], '') END AS r_away_team,
         CASE WHEN list_position(h, 'home_goals') > 0 THEN nullif(f[list_position(h, 'home_goals')], '') END AS r_home_goals,
         CASE WHEN list_position(h, 'away_goals') > 0 THEN nullif(f[list_position(h, 'away_goals')], '') END AS r_away_goals,
         CASE WHEN list_position(h, 'home_coach') > 0 THEN nullif(f[list_position(h, 'home_coach')], '') END AS r_home_coach,
         CASE WHEN list_position(h, 'away_coach') > 0 THEN nullif(f[list_position(h, 'away_coach')], '') END AS r_away_coach,
         CASE WHEN list_position(h, 'home_position') > 0 THEN nullif(f[list_position(h, 'home_position')], '') END AS r_home_position,
         CASE WHEN list_position(h, 'away_position') > 0 THEN nullif(f[list_position(h, 'away_position')], '') END AS r_away_position
  FROM data
),
typed AS (
  SELECT *,
         CASE WHEN regexp_full_match(r_match_id, '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(r_match_id, '^([+-]?[0-9]+)', 1) AS BIGINT) END AS match_id,
         r_competition AS competition,
         r_group_name AS group_name,
         CASE WHEN regexp_full_match(r_season, '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(r_season, '^([+-]?[0-9]+)', 1) AS INTEGER) END AS season,
         CASE WHEN regexp_full_match(r_match_round, '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(r_match_round, '^([+-]?[0-9]+)', 1) AS INTEGER) END AS match_round,
         CASE WHEN regexp_full_match(r_match_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(r_match_date AS DATE) END AS match_date,
         r_stadium AS stadium,
         CASE WHEN regexp_full_match(r_attendance, '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(r_attendance, '^([+-]?[0-9]+)', 1) AS INTEGER) END AS attendance,
         r_home_team AS home_team,
         r_away_team AS away_team,
         CASE WHEN regexp_full_match(r_home_goals, '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(r_home_goals, '^([+-]?[0-9]+)', 1) AS INTEGER) END AS home_goals,
         CASE WHEN regexp_full_match(r_away_goals, '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(r_away_goals, '^([+-]?[0-9]+)', 1) AS INTEGER) END AS away_goals,
         r_home_coach AS home_coach,
         r_away_coach AS away_coach,
         CASE WHEN regexp_full_match(r_home_position, '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(r_home_position, '^([+-]?[0-9]+)', 1) AS INTEGER) END AS home_position,
         CASE WHEN regexp_full_match(r_away_position, '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(r_away_position, '^([+-]?[0-9]+)', 1) AS INTEGER) END AS away_position
  FROM raw
),
checked AS (
  SELECT *, CASE WHEN h IS NULL THEN 'missing_header' WHEN len(f) <> len(h) THEN 'field_count' WHEN match_id IS NULL THEN 'bad_match_id' WHEN season IS NULL THEN 'bad_season' WHEN match_round IS NULL THEN 'bad_match_round' WHEN r_competition IS NULL THEN 'missing_competition' WHEN r_home_team IS NULL THEN 'missing_home_team' WHEN r_away_team IS NULL THEN 'missing_away_team' WHEN r_match_date IS NOT NULL AND match_date IS NULL THEN 'bad_match_date' WHEN r_attendance IS NOT NULL AND attendance IS NULL THEN 'bad_attendance' WHEN r_home_goals IS NOT NULL AND home_goals IS NULL THEN 'bad_home_goals' WHEN r_away_goals IS NOT NULL AND away_goals IS NULL THEN 'bad_away_goals' WHEN r_home_position IS NOT NULL AND home_position IS NULL THEN 'bad_home_position' WHEN r_away_position IS NOT NULL AND away_position IS NULL THEN 'bad_away_position' END AS reason FROM typed
)
SELECT file_name, line_number, match_id, competition, group_name, season, match_round, match_date, stadium, attendance, home_team, away_team, home_goals, away_goals, home_coach, away_coach, home_position, away_position
FROM checked WHERE reason IS NULL
