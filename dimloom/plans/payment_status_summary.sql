-- with: clean_invoice
SELECT CAST(date_trunc('month', invoice_issued_date) AS DATE) AS issue_month, payment_status,
       count(*)::BIGINT AS n_invoices,
       CAST(sum(total_charge) AS DECIMAL(18,2)) AS billed,
       CAST(sum(amount_paid) AS DECIMAL(18,2)) AS paid,
       CAST(sum(total_charge) - sum(amount_paid) AS DECIMAL(18,2)) AS outstanding
FROM clean_invoice GROUP BY 1, 2
