WITH known AS (SELECT DISTINCT alias FROM team_aliases),
rows_f AS (
  SELECT m.competition, m.season, m.match_id, m.updated_at,
         CASE WHEN m.home_goals IS NULL OR m.away_goals IS NULL THEN 1 ELSE 0 END AS null_score,
         CASE WHEN m.attendance IS NULL OR m.attendance <= 0 THEN 1 ELSE 0 END AS bad_attendance,
         (CASE WHEN m.home_team <> trim(m.home_team, {WS}) THEN 1 ELSE 0 END)
           + (CASE WHEN m.away_team <> trim(m.away_team, {WS}) THEN 1 ELSE 0 END) AS padded_names,
         (CASE WHEN kh.alias IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN ka.alias IS NOT NULL THEN 1 ELSE 0 END) AS alias_names,
         (CASE WHEN m.home_coach IS NULL THEN 1 ELSE 0 END) + (CASE WHEN m.away_coach IS NULL THEN 1 ELSE 0 END) AS null_coach
  FROM match_results m
  LEFT JOIN known kh ON kh.alias = trim(m.home_team, {WS})
  LEFT JOIN known ka ON ka.alias = trim(m.away_team, {WS})
),
per_match AS (
  SELECT competition, season, match_id, count(*) AS n, count(DISTINCT updated_at) AS versions,
         sum(null_score) AS null_score, sum(bad_attendance) AS bad_attendance, sum(padded_names) AS padded_names,
         sum(alias_names) AS alias_names, sum(null_coach) AS null_coach
  FROM rows_f GROUP BY competition, season, match_id
)
SELECT competition, season, sum(n)::BIGINT AS rows, (sum(n) - sum(versions))::BIGINT AS repeats,
       count(*) FILTER (WHERE versions >= 2)::BIGINT AS corrected,
       sum(null_score)::BIGINT AS null_score, sum(bad_attendance)::BIGINT AS bad_attendance,
       sum(padded_names)::BIGINT AS padded_names, sum(alias_names)::BIGINT AS alias_names,
       sum(null_coach)::BIGINT AS null_coach
FROM per_match GROUP BY competition, season
