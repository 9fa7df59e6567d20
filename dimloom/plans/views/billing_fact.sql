-- with: clean_invoice, bridge
-- Invoices matched to every bridge row in force on the issue date.
SELECT i.billing_id, b.cust_prod_id, b.cust_sk, b.cust_prod_sk,
       CAST(strftime(i.invoice_issued_date, '%Y%m%d') AS INTEGER) AS date_sk,
       i.total_charge, i.amount_paid, i.payment_status, i.invoice_issued_date, i.customer_id
FROM clean_invoice i
JOIN bridge b
  ON b.customer_id = i.customer_id
 AND i.invoice_issued_date BETWEEN b.effective_from AND b.effective_to
 AND b.start_date <= i.invoice_issued_date
 AND (b.end_date IS NULL OR i.invoice_issued_date <= b.end_date)
WHERE i.invoice_issued_date BETWEEN DATE '2020-01-01' AND DATE '2026-12-31'
