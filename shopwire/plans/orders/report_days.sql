-- Every day of the default reporting period.
SELECT day::DATE AS day
FROM generate_series(DATE '2025-01-13', DATE '2025-02-28', INTERVAL 1 DAY) AS days (day)
