-- with prelude
SELECT coach,
       count(*) FILTER (WHERE result = 'win')::BIGINT AS wins,
       count(*) FILTER (WHERE result = 'loss')::BIGINT AS losses,
       coalesce(sum(goals_for), 0)::BIGINT AS goals_for,
       coalesce(sum(goals_against), 0)::BIGINT AS goals_against
FROM tm WHERE coach IS NOT NULL GROUP BY coach
HAVING count(*) FILTER (WHERE result = 'win') > 0 AND count(*) FILTER (WHERE result = 'loss') > 0
