-- with prelude
SELECT coach, count(*)::BIGINT AS games,
       count(*) FILTER (WHERE result = 'win')::BIGINT AS wins,
       count(*) FILTER (WHERE result = 'loss')::BIGINT AS losses,
       (count(*) FILTER (WHERE result = 'win'))::DOUBLE / count(*)::DOUBLE * 100.0 AS win_pct
FROM tm WHERE coach IS NOT NULL GROUP BY coach
