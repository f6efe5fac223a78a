-- with prelude
SELECT count(coach) > 0 AS has_coach FROM tm
