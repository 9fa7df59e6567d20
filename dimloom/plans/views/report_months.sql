-- First days of the reported months.
SELECT CAST(m AS DATE) AS month FROM generate_series(DATE '2020-01-01', DATE '2025-09-01', INTERVAL 1 MONTH) t(m)
