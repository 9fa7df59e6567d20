-- with: clean_assignment, clean_invoice, clean_cdr
SELECT source_column, outside_date, count(*)::BIGINT AS n_rows FROM (
  SELECT 'subscription_feed.start_date' AS source_column, start_date AS outside_date FROM clean_assignment
  UNION ALL SELECT 'subscription_feed.end_date', end_date FROM clean_assignment
  UNION ALL SELECT 'invoice_feed.invoice_issued_date', invoice_issued_date FROM clean_invoice
  UNION ALL SELECT 'cdrs.usage_start', CAST(usage_start AS DATE) FROM clean_cdr)
WHERE outside_date IS NOT NULL AND NOT (outside_date BETWEEN DATE '2020-01-01' AND DATE '2026-12-31')
GROUP BY 1, 2
