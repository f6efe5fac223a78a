-- with prelude
, leagues AS (SELECT code, any_value(tier) AS tier FROM competitions WHERE format = 'league' GROUP BY code),
per_season AS (
  SELECT team, season, min(struct_pack(tier := l.tier, competition := t.competition)) AS best
  FROM (SELECT DISTINCT team, season, competition FROM tm) t JOIN leagues l ON l.code = t.competition
  GROUP BY team, season
),
moves AS (
  SELECT team, season,
         lag(season) OVER w AS from_season,
         lag(best.competition) OVER w AS from_competition,
         best.competition AS to_competition,
         lag(best.tier) OVER w AS from_tier,
         best.tier AS to_tier
  FROM per_season
  WINDOW w AS (PARTITION BY team ORDER BY season)
)
SELECT team, season, from_season, from_competition, to_competition, from_tier, to_tier,
       CASE WHEN to_tier < from_tier THEN 'promoted' ELSE 'relegated' END AS movement
FROM moves WHERE from_tier IS NOT NULL AND from_tier <> to_tier
