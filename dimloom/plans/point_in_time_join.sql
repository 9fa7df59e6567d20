-- with: clean_invoice, dim_customer
SELECT i.billing_id, i.customer_id, i.invoice_issued_date, v.effective_from, v.region, v.customer_type
FROM clean_invoice i JOIN dim_customer v
  ON v.customer_id = i.customer_id AND i.invoice_issued_date BETWEEN v.effective_from AND v.effective_to
