-- with: clean_customer
-- Failing rows per domain rule.
SELECT 'subscriber_feed' AS table_name, customer_id AS row_key, 'type_domain' AS rule, customer_type AS bad_value
FROM clean_customer WHERE customer_type IS NOT NULL AND customer_type NOT IN ('Prepaid', 'Postpaid')
UNION ALL SELECT 'subscriber_feed', customer_id, 'msisdn_length', msisdn FROM clean_customer WHERE length(msisdn) > 15
UNION ALL SELECT 'subscriber_feed', customer_id, 'name_length', customer_name FROM clean_customer WHERE length(customer_name) > 100
UNION ALL SELECT 'subscriber_feed', customer_id, 'region_length', region FROM clean_customer WHERE length(region) > 50
UNION ALL SELECT 'tariff_plan', product_id, 'product_type_domain', product_type FROM tariff_plan WHERE product_type IS NOT NULL AND product_type NOT IN ('Prepaid', 'Postpaid')
UNION ALL SELECT 'tariff_plan', product_id, 'code_length', product_code FROM tariff_plan WHERE length(product_code) > 10
