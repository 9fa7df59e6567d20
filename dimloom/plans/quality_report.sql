-- with: clean_customer, clean_assignment, clean_invoice, clean_cdr, unique_violations, domain_violations, fk_orphans
WITH rules(rule, severity) AS (VALUES
  ('not_null:subscriber_feed.msisdn', 'warning'), ('not_null:subscriber_feed.customer_name', 'warning'),
  ('not_null:subscriber_feed.region', 'warning'), ('not_null:subscriber_feed.customer_type', 'warning'),
  ('not_null:subscriber_feed.activation_date', 'warning'), ('not_null:subscription_feed.customer_id', 'warning'),
  ('not_null:subscription_feed.product_id', 'warning'), ('not_null:subscription_feed.start_date', 'warning'),
  ('not_null:invoice_feed.customer_id', 'warning'), ('not_null:invoice_feed.billing_period_start', 'warning'),
  ('not_null:invoice_feed.billing_period_end', 'warning'), ('not_null:invoice_feed.total_charge', 'warning'),
  ('not_null:invoice_feed.amount_paid', 'warning'), ('not_null:invoice_feed.invoice_issued_date', 'warning'),
  ('not_null:cdrs.customer_id', 'warning'), ('not_null:cdrs.service_id', 'warning'),
  ('not_null:cdrs.usage_start', 'warning'), ('not_null:cdrs.usage_end', 'warning'),
  ('not_null:cdrs.quantity', 'warning'), ('not_null:cdrs.charge', 'warning'),
  ('unique:subscriber_feed.customer_id', 'error'), ('unique:subscriber_feed.msisdn', 'error'),
  ('unique:tariff_plan.product_id', 'error'), ('unique:tariff_plan.product_code', 'error'),
  ('unique:network_service.service_id', 'error'), ('unique:network_service.service_name', 'error'),
  ('unique:cdrs.cdr_id', 'error'),
  ('domain:type_domain', 'warning'), ('domain:msisdn_length', 'warning'), ('domain:name_length', 'warning'),
  ('domain:region_length', 'warning'), ('domain:product_type_domain', 'warning'), ('domain:code_length', 'warning'),
  ('fk:subscription_feed.customer_id', 'error'), ('fk:subscription_feed.product_id', 'error'),
  ('fk:invoice_feed.customer_id', 'error'), ('fk:cdrs.customer_id', 'error'), ('fk:cdrs.service_id', 'error'),
  ('cdr_outside_calendar', 'warning'), ('cdr_unknown_service', 'warning'), ('postpaid_without_plan', 'warning'),
  ('invoice_unmatched', 'warning'), ('invoice_multi_matched', 'warning'), ('calendar_gap_end_date', 'warning')),
matches AS (
  SELECT i.billing_id, count(a.cust_prod_id) AS n FROM clean_invoice i LEFT JOIN clean_assignment a
    ON a.customer_id = i.customer_id AND a.start_date <= i.invoice_issued_date
   AND (a.end_date IS NULL OR i.invoice_issued_date <= a.end_date)
  GROUP BY i.billing_id),
counts AS (
  SELECT 'not_null:subscriber_feed.' || c AS rule, n FROM (
    SELECT 'msisdn' AS c, count(*) FILTER (WHERE msisdn IS NULL) AS n FROM subscriber_feed
    UNION ALL SELECT 'customer_name', count(*) FILTER (WHERE customer_name IS NULL) FROM subscriber_feed
    UNION ALL SELECT 'region', count(*) FILTER (WHERE region IS NULL) FROM subscriber_feed
    UNION ALL SELECT 'customer_type', count(*) FILTER (WHERE customer_type IS NULL) FROM subscriber_feed
    UNION ALL SELECT 'activation_date', count(*) FILTER (WHERE activation_date IS NULL) FROM subscriber_feed)
  UNION ALL SELECT 'not_null:subscription_feed.' || c, n FROM (
    SELECT 'customer_id' AS c, count(*) FILTER (WHERE customer_id IS NULL) AS n FROM subscription_feed
    UNION ALL SELECT 'product_id', count(*) FILTER (WHERE product_id IS NULL) FROM subscription_feed
    UNION ALL SELECT 'start_date', count(*) FILTER (WHERE start_date IS NULL) FROM subscription_feed)
  UNION ALL SELECT 'not_null:invoice_feed.' || c, n FROM (
    SELECT 'customer_id' AS c, count(*) FILTER (WHERE customer_id IS NULL) AS n FROM invoice_feed
    UNION ALL SELECT 'billing_period_start', count(*) FILTER (WHERE billing_period_start IS NULL) FROM invoice_feed
    UNION ALL SELECT 'billing_period_end', count(*) FILTER (WHERE billing_period_end IS NULL) FROM invoice_feed
    UNION ALL SELECT 'total_charge', count(*) FILTER (WHERE total_charge IS NULL) FROM invoice_feed
    UNION ALL SELECT 'amount_paid', count(*) FILTER (WHERE amount_paid IS NULL) FROM invoice_feed
    UNION ALL SELECT 'invoice_issued_date', count(*) FILTER (WHERE invoice_issued_date IS NULL) FROM invoice_feed)
  UNION ALL SELECT 'not_null:cdrs.' || c, n FROM (
    SELECT 'customer_id' AS c, count(*) FILTER (WHERE customer_id IS NULL) AS n FROM cdrs
    UNION ALL SELECT 'service_id', count(*) FILTER (WHERE service_id IS NULL) FROM cdrs
    UNION ALL SELECT 'usage_start', count(*) FILTER (WHERE usage_start IS NULL) FROM cdrs
    UNION ALL SELECT 'usage_end', count(*) FILTER (WHERE usage_end IS NULL) FROM cdrs
    UNION ALL SELECT 'quantity', count(*) FILTER (WHERE quantity IS NULL) FROM cdrs
    UNION ALL SELECT 'charge', count(*) FILTER (WHERE charge IS NULL) FROM cdrs)
  UNION ALL SELECT 'unique:' || table_name || '.' || key_columns, count(*) FROM unique_violations GROUP BY 1
  UNION ALL SELECT 'domain:' || rule, count(*) FROM domain_violations GROUP BY 1
  UNION ALL SELECT 'fk:' || child_table || '.' || child_column, sum(n_rows) FROM fk_orphans GROUP BY 1
  UNION ALL SELECT 'cdr_outside_calendar', count(*) FROM clean_cdr
    WHERE NOT (CAST(usage_start AS DATE) BETWEEN DATE '2020-01-01' AND DATE '2026-12-31')
  UNION ALL SELECT 'cdr_unknown_service', count(*) FROM clean_cdr
    WHERE service_id NOT IN (SELECT service_id FROM network_service) OR service_id IS NULL
  UNION ALL SELECT 'postpaid_without_plan', count(*) FROM clean_customer c
    WHERE customer_type = 'Postpaid' AND deactivation_date IS NULL
      AND NOT EXISTS (SELECT 1 FROM clean_assignment a WHERE a.customer_id = c.customer_id AND a.is_current)
  UNION ALL SELECT 'invoice_unmatched', count(*) FILTER (WHERE n = 0) FROM matches
  UNION ALL SELECT 'invoice_multi_matched', count(*) FILTER (WHERE n > 1) FROM matches
  UNION ALL SELECT 'calendar_gap_end_date', count(*) FROM clean_assignment
    WHERE end_date IS NOT NULL AND NOT (end_date BETWEEN DATE '2020-01-01' AND DATE '2026-12-31'))
SELECT r.rule, CAST(coalesce(c.n, 0) AS BIGINT) AS n_failed, r.severity
FROM rules r LEFT JOIN counts c ON c.rule = r.rule
