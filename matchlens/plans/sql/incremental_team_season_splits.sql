-- with prelude
SELECT season, team,
       count(*) FILTER (WHERE side = 'home' AND result = 'win')::BIGINT AS home_wins,
       count(*) FILTER (WHERE side = 'home' AND result = 'draw')::BIGINT AS home_draws,
       count(*) FILTER (WHERE side = 'home' AND result = 'loss')::BIGINT AS home_losses,
       count(*) FILTER (WHERE side = 'away' AND result = 'win')::BIGINT AS away_wins,
       count(*) FILTER (WHERE side = 'away' AND result = 'draw')::BIGINT AS away_draws,
       count(*) FILTER (WHERE side = 'away' AND result = 'loss')::BIGINT AS away_losses
FROM tm GROUP BY season, team
