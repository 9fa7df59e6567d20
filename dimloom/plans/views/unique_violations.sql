-- with: clean_customer
-- Key values held by more than one row, per uniqueness rule.
SELECT 'subscriber_feed' AS table_name, 'customer_id' AS key_columns, CAST(customer_id AS VARCHAR) AS key_value, count(*)::BIGINT AS n_rows
FROM clean_customer GROUP BY customer_id HAVING count(*) > 1
UNION ALL SELECT 'subscriber_feed', 'msisdn', msisdn, count(*) FROM clean_customer WHERE msisdn IS NOT NULL GROUP BY msisdn HAVING count(*) > 1
UNION ALL SELECT 'tariff_plan', 'product_id', CAST(product_id AS VARCHAR), count(*) FROM tariff_plan GROUP BY product_id HAVING count(*) > 1
UNION ALL SELECT 'tariff_plan', 'product_code', product_code, count(*) FROM tariff_plan WHERE product_code IS NOT NULL GROUP BY product_code HAVING count(*) > 1
UNION ALL SELECT 'network_service', 'service_id', CAST(service_id AS VARCHAR), count(*) FROM network_service GROUP BY service_id HAVING count(*) > 1
UNION ALL SELECT 'network_service', 'service_name', service_name, count(*) FROM network_service WHERE service_name IS NOT NULL GROUP BY service_name HAVING count(*) > 1
UNION ALL SELECT 'cdrs', 'cdr_id', CAST(cdr_id AS VARCHAR), count(*) FROM cdrs GROUP BY cdr_id HAVING count(*) > 1
