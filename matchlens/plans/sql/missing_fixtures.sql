-- with prelude
, side AS (SELECT DISTINCT competition, coalesce(group_name, chr(0)) AS g, season, team FROM tm),
held AS (SELECT competition, coalesce(group_name, chr(0)) AS g, season, home_team, away_team, count(*) AS n FROM cm GROUP BY ALL)
SELECT a.competition, nullif(a.g, chr(0)) AS group_name, a.season, a.team AS home_team, b.team AS away_team,
       coalesce(h.n, 0)::BIGINT AS matches, coalesce(r.n, 0)::BIGINT AS reverse_matches
FROM side a JOIN side b ON a.competition = b.competition AND a.g = b.g AND a.season = b.season AND a.team <> b.team
LEFT JOIN held h ON a.competition = h.competition AND a.g = h.g AND a.season = h.season AND h.home_team = a.team AND h.away_team = b.team
LEFT JOIN held r ON a.competition = r.competition AND a.g = r.g AND a.season = r.season AND r.home_team = b.team AND r.away_team = a.team
WHERE coalesce(h.n, 0) <> 1
