-- with prelude
SELECT team, count(*)::BIGINT AS losses FROM tm WHERE result = 'loss' GROUP BY team ORDER BY losses DESC, team LIMIT 10
