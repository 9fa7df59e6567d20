-- with: clean_customer
SELECT 'Total Customers' AS metric, count(*)::BIGINT AS value FROM clean_customer
UNION ALL SELECT 'Active Customers', count(*) FILTER (WHERE deactivation_date IS NULL)::BIGINT FROM clean_customer
UNION ALL SELECT 'Postpaid Customers', count(*) FILTER (WHERE customer_type = 'Postpaid')::BIGINT FROM clean_customer
UNION ALL SELECT 'Prepaid Customers', count(*) FILTER (WHERE customer_type = 'Prepaid')::BIGINT FROM clean_customer
