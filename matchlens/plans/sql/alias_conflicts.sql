WITH pairs AS (SELECT alias, canonical, count(*) AS copies FROM team_aliases GROUP BY alias, canonical)
SELECT alias, 'repeated' AS problem FROM pairs GROUP BY alias HAVING max(copies) > 1
UNION ALL
SELECT alias, 'two_targets' FROM pairs GROUP BY alias HAVING count(*) > 1
UNION ALL
SELECT DISTINCT alias, 'chain' FROM pairs WHERE canonical IN (SELECT alias FROM team_aliases)
UNION ALL
SELECT DISTINCT alias, 'self' FROM pairs WHERE alias = canonical
