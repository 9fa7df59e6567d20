-- with: clean_customer, clean_assignment, clean_invoice, clean_cdr, dim_product, dim_service, dim_customer, bridge, billing_fact, usage_fact
SELECT 'dim_product' AS load_name, (SELECT count(*) FROM tariff_plan)::BIGINT AS n_read,
       (SELECT count(*) FROM dim_product)::BIGINT AS n_written,
       (SELECT count(*) FROM tariff_plan WHERE product_id NOT IN (SELECT product_id FROM dim_product))::BIGINT AS n_rejected
UNION ALL SELECT 'dim_service', (SELECT count(*) FROM network_service), (SELECT count(*) FROM dim_service),
       (SELECT count(*) FROM network_service WHERE service_id NOT IN (SELECT service_id FROM dim_service))
UNION ALL SELECT 'dim_customer', (SELECT count(*) FROM clean_customer), (SELECT count(*) FROM dim_customer),
       (SELECT count(*) FROM clean_customer WHERE customer_id NOT IN (SELECT customer_id FROM dim_customer))
UNION ALL SELECT 'dim_customer_product', (SELECT count(*) FROM clean_assignment), (SELECT count(*) FROM bridge),
       (SELECT count(*) FROM clean_assignment WHERE cust_prod_id NOT IN (SELECT cust_prod_id FROM bridge))
UNION ALL SELECT 'fact_billing', (SELECT count(*) FROM clean_invoice), (SELECT count(*) FROM billing_fact),
       (SELECT count(*) FROM clean_invoice WHERE billing_id NOT IN (SELECT billing_id FROM billing_fact))
UNION ALL SELECT 'fact_usage', (SELECT count(*) FROM clean_cdr), (SELECT count(*) FROM usage_fact),
       (SELECT count(*) FROM clean_cdr r WHERE NOT EXISTS (
          SELECT 1 FROM usage_fact f WHERE f.customer_id = r.customer_id AND f.service_id = r.service_id
             AND f.usage_date = CAST(r.usage_start AS DATE)))
