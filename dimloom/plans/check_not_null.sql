SELECT table_name, column_name, n_null FROM (
  SELECT 'subscriber_feed' AS table_name, 'msisdn' AS column_name, count(*) FILTER (WHERE msisdn IS NULL)::BIGINT AS n_null FROM subscriber_feed
  UNION ALL SELECT 'subscriber_feed', 'customer_name', count(*) FILTER (WHERE customer_name IS NULL) FROM subscriber_feed
  UNION ALL SELECT 'subscriber_feed', 'region', count(*) FILTER (WHERE region IS NULL) FROM subscriber_feed
  UNION ALL SELECT 'subscriber_feed', 'customer_type', count(*) FILTER (WHERE customer_type IS NULL) FROM subscriber_feed
  UNION ALL SELECT 'subscriber_feed', 'activation_date', count(*) FILTER (WHERE activation_date IS NULL) FROM subscriber_feed
  UNION ALL SELECT 'subscription_feed', 'customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM subscription_feed
  UNION ALL SELECT 'subscription_feed', 'product_id', count(*) FILTER (WHERE product_id IS NULL) FROM subscription_feed
  UNION ALL SELECT 'subscription_feed', 'start_date', count(*) FILTER (WHERE start_date IS NULL) FROM subscription_feed
  UNION ALL SELECT 'invoice_feed', 'customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM invoice_feed
  UNION ALL SELECT 'invoice_feed', 'billing_period_start', count(*) FILTER (WHERE billing_period_start IS NULL) FROM invoice_feed
  UNION ALL SELECT 'invoice_feed', 'billing_period_end', count(*) FILTER (WHERE billing_period_end IS NULL) FROM invoice_feed
  UNION ALL SELECT 'invoice_feed', 'total_charge', count(*) FILTER (WHERE total_charge IS NULL) FROM invoice_feed
  UNION ALL SELECT 'invoice_feed', 'amount_paid', count(*) FILTER (WHERE amount_paid IS NULL) FROM invoice_feed
  UNION ALL SELECT 'invoice_feed', 'invoice_issued_date', count(*) FILTER (WHERE invoice_issued_date IS NULL) FROM invoice_feed
  UNION ALL SELECT 'cdrs', 'customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM cdrs
  UNION ALL SELECT 'cdrs', 'service_id', count(*) FILTER (WHERE service_id IS NULL) FROM cdrs
  UNION ALL SELECT 'cdrs', 'usage_start', count(*) FILTER (WHERE usage_start IS NULL) FROM cdrs
  UNION ALL SELECT 'cdrs', 'usage_end', count(*) FILTER (WHERE usage_end IS NULL) FROM cdrs
  UNION ALL SELECT 'cdrs', 'quantity', count(*) FILTER (WHERE quantity IS NULL) FROM cdrs
  UNION ALL SELECT 'cdrs', 'charge', count(*) FILTER (WHERE charge IS NULL) FROM cdrs)
