-- with prelude
SELECT * FROM tm WHERE side = 'away'
