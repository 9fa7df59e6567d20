-- with: unique_violations
SELECT * FROM unique_violations
