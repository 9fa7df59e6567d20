-- with: clean_assignment, clean_invoice, clean_cdr, billing_fact
WITH r AS (
    SELECT 'dim_customer_product' AS load_name, a.cust_prod_id AS record_id, a.customer_id,
           a.start_date AS record_date, CAST(NULL AS DECIMAL(18,4)) AS amount,
           a.product_id IN (SELECT product_id FROM tariff_plan) AS known, 'unknown_product' AS unknown, true AS billed
    FROM clean_assignment a
    UNION ALL
    SELECT 'fact_billing', i.billing_id, i.customer_id, i.invoice_issued_date, i.total_charge, true, '',
           i.billing_id IN (SELECT billing_id FROM billing_fact) FROM clean_invoice i
    UNION ALL
    SELECT 'fact_usage', u.cdr_id, u.customer_id, CAST(u.usage_start AS DATE), u.revenue,
           u.service_id IN (SELECT service_id FROM network_service), 'unknown_service', true FROM clean_cdr u),
judged AS (SELECT *, customer_id IN (SELECT customer_id FROM subscriber_feed) AS has_customer,
                  record_date BETWEEN DATE '2020-01-01' AND DATE '2026-12-31' AS inside FROM r)
SELECT load_name, record_id, 'unknown_customer' AS reason, customer_id, record_date, amount
FROM judged WHERE NOT has_customer
UNION ALL
SELECT load_name, record_id, unknown, customer_id, record_date, amount FROM judged WHERE NOT known
UNION ALL
SELECT load_name, record_id, 'outside_calendar', customer_id, record_date, amount FROM judged WHERE NOT inside
UNION ALL
SELECT load_name, record_id, 'no_assignment', customer_id, record_date, amount
FROM judged WHERE has_customer AND inside AND NOT billed
