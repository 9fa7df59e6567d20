-- Non-null references without a parent, with the distinct child ids holding each.
SELECT 'subscription_feed' AS child_table, 'customer_id' AS child_column, customer_id AS orphan_value, count(DISTINCT cust_prod_id)::BIGINT AS n_rows
FROM subscription_feed WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM subscriber_feed WHERE customer_id IS NOT NULL) GROUP BY customer_id
UNION ALL SELECT 'subscription_feed', 'product_id', product_id, count(DISTINCT cust_prod_id) FROM subscription_feed
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM tariff_plan) GROUP BY product_id
UNION ALL SELECT 'invoice_feed', 'customer_id', customer_id, count(DISTINCT billing_id) FROM invoice_feed
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM subscriber_feed WHERE customer_id IS NOT NULL) GROUP BY customer_id
UNION ALL SELECT 'cdrs', 'customer_id', customer_id, count(DISTINCT cdr_id) FROM cdrs
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM subscriber_feed WHERE customer_id IS NOT NULL) GROUP BY customer_id
UNION ALL SELECT 'cdrs', 'service_id', service_id, count(DISTINCT cdr_id) FROM cdrs
WHERE service_id IS NOT NULL AND service_id NOT IN (SELECT service_id FROM network_service) GROUP BY service_id
