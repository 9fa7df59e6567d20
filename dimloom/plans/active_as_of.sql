-- with: clean_customer
SELECT customer_id, customer_type, region FROM clean_customer
WHERE deactivation_date IS NULL OR deactivation_date > DATE '2025-06-30'
