-- with prelude
SELECT * FROM cm
