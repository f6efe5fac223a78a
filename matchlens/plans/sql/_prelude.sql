WITH
current AS (
  SELECT * FROM match_results
  QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY updated_at DESC) = 1
),
alias AS (
  SELECT alias, min(canonical) AS canonical FROM team_aliases GROUP BY alias
),
cm AS (
  SELECT c.match_id, c.competition, c.group_name, c.season, c.match_round, c.match_date, c.stadium, c.attendance,
         coalesce(ah.canonical, trim(c.home_team, {WS})) AS home_team,
         coalesce(aw.canonical, trim(c.away_team, {WS})) AS away_team,
         c.home_goals, c.away_goals, c.home_coach, c.away_coach, c.home_position, c.away_position, c.updated_at
  FROM current c
  LEFT JOIN alias ah ON ah.alias = trim(c.home_team, {WS})
  LEFT JOIN alias aw ON aw.alias = trim(c.away_team, {WS})
),
tm AS (
  SELECT match_id, 'home' AS side, competition, group_name, season, match_round, match_date, stadium, attendance,
         home_team AS team, away_team AS opponent, home_goals AS goals_for, away_goals AS goals_against,
         home_coach AS coach,
         CASE WHEN home_goals > away_goals THEN 'win' WHEN home_goals < away_goals THEN 'loss' ELSE 'draw' END AS result
  FROM cm
  UNION ALL
  SELECT match_id, 'away', competition, group_name, season, match_round, match_date, stadium, attendance,
         away_team, home_team, away_goals, home_goals, away_coach,
         CASE WHEN away_goals > home_goals THEN 'win' WHEN away_goals < home_goals THEN 'loss' ELSE 'draw' END
  FROM cm
),
busiest AS (
  SELECT team, max(season) AS season FROM tm GROUP BY team ORDER BY count(*) DESC, team LIMIT 1
)
