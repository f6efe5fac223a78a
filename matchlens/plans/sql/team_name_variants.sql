-- with prelude
, occ AS (
  SELECT raw_name, count(*) AS n
  FROM (SELECT home_team AS raw_name FROM match_results UNION ALL SELECT away_team FROM match_results)
  GROUP BY raw_name
),
named AS (
  SELECT coalesce(a.canonical, trim(o.raw_name, {WS})) AS team, o.n
  FROM occ o LEFT JOIN alias a ON a.alias = trim(o.raw_name, {WS})
)
SELECT team, count(*)::BIGINT AS spellings, sum(n)::BIGINT AS occurrences
FROM named GROUP BY team HAVING count(*) >= 2
