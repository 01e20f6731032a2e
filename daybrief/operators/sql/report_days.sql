-- The seven days before the pinned report date.
SELECT DATE '2024-01-31' - back::INT AS date FROM generate_series(1, 7) AS steps(back)
