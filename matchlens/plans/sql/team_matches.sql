-- with prelude
SELECT * FROM tm
