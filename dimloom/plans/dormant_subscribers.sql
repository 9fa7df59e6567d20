-- with: clean_customer, clean_cdr
SELECT c.customer_id, c.customer_type, c.region, c.activation_date, u.last_usage_date,
       CAST(DATE '2025-09-10' - u.last_usage_date AS INTEGER) AS days_silent
FROM clean_customer c
LEFT JOIN (SELECT customer_id, max(CAST(usage_start AS DATE)) AS last_usage_date FROM clean_cdr
           WHERE CAST(usage_start AS DATE) < DATE '2025-09-10' GROUP BY customer_id) u
  ON u.customer_id = c.customer_id
WHERE (c.deactivation_date IS NULL OR c.deactivation_date > DATE '2025-09-10')
  AND NOT EXISTS (SELECT 1 FROM clean_cdr r WHERE r.customer_id = c.customer_id
                  AND CAST(r.usage_start AS DATE) BETWEEN DATE '2025-08-11' AND DATE '2025-09-09')
