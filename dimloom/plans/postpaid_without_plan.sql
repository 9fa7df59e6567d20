-- with: clean_customer, clean_assignment
SELECT customer_id, msisdn, region FROM clean_customer c
WHERE customer_type = 'Postpaid' AND deactivation_date IS NULL
  AND NOT EXISTS (SELECT 1 FROM clean_assignment a WHERE a.customer_id = c.customer_id AND a.is_current)
