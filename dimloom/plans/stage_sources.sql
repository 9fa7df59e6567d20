SELECT 'tariff_plan' AS table_name, 'CRM' AS source_system, count(*)::BIGINT AS n_rows FROM tariff_plan
UNION ALL SELECT 'network_service', 'NETWORK', count(*) FROM network_service
UNION ALL SELECT 'subscriber_feed', 'CRM', count(*) FROM subscriber_feed
UNION ALL SELECT 'subscription_feed', 'CRM', count(*) FROM subscription_feed
UNION ALL SELECT 'invoice_feed', 'BILLING', count(*) FROM invoice_feed
UNION ALL SELECT 'cdrs', 'NETWORK', count(*) FROM cdrs
