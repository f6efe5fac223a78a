-- with prelude
SELECT team, count(*)::BIGINT AS games,
       count(*) FILTER (WHERE result = 'win')::BIGINT AS wins,
       count(*) FILTER (WHERE result = 'draw')::BIGINT AS draws,
       count(*) FILTER (WHERE result = 'loss')::BIGINT AS losses
FROM tm GROUP BY team
