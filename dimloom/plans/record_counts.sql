SELECT 'Billing Records' AS metric, count(DISTINCT billing_id)::BIGINT AS value FROM invoice_feed
UNION ALL SELECT 'CDR Records', count(DISTINCT cdr_id)::BIGINT FROM cdrs
