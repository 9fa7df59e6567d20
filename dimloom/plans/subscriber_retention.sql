-- with: clean_customer, report_months
WITH cohorts AS (SELECT *, CAST(date_trunc('month', activation_date) AS DATE) AS cohort_month FROM clean_customer)
SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, m.month) AS INTEGER) AS months_since,
       count(*) AS cohort_size,
       count(*) FILTER (c.deactivation_date IS NULL OR (c.deactivation_date >= m.month
                                                        AND c.deactivation_date >= c.activation_date)) AS retained,
       count(*) FILTER (c.deactivation_date IS NULL OR (c.deactivation_date >= m.month
                                                        AND c.deactivation_date >= c.activation_date))
       / CAST(count(*) AS DOUBLE) AS retention
FROM cohorts c JOIN report_months m ON m.month > c.cohort_month
GROUP BY c.cohort_month, m.month
