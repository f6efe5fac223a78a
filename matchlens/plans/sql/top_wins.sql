-- with prelude
SELECT team, count(*)::BIGINT AS wins FROM tm WHERE result = 'win' GROUP BY team ORDER BY wins DESC, team LIMIT 10
