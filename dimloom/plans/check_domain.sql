-- with: domain_violations
SELECT * FROM domain_violations
