-- with: dim_product, dim_service, dim_customer, bridge, billing_fact, usage_fact
-- Rows of each published warehouse table.
SELECT 'dim_date' AS table_name, CAST(DATE '2026-12-31' - DATE '2020-01-01' + 1 AS BIGINT) AS n_rows
UNION ALL SELECT 'dim_product', count(*) FROM dim_product
UNION ALL SELECT 'dim_service', count(*) FROM dim_service
UNION ALL SELECT 'dim_customer', count(*) FROM dim_customer
UNION ALL SELECT 'dim_customer_product', count(*) FROM bridge
UNION ALL SELECT 'fact_billing', count(*) FROM billing_fact
UNION ALL SELECT 'fact_usage', count(*) FROM usage_fact
