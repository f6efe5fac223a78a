-- with prelude
, raw AS (SELECT home_team AS raw_name FROM match_results UNION SELECT away_team FROM match_results)
SELECT r.raw_name, coalesce(a.canonical, trim(r.raw_name, {WS})) AS team
FROM raw r LEFT JOIN alias a ON a.alias = trim(r.raw_name, {WS})
