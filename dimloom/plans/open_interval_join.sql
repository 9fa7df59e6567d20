-- with: clean_invoice, clean_assignment
SELECT i.billing_id, a.cust_prod_id, i.customer_id, a.product_id, i.invoice_issued_date
FROM clean_invoice i JOIN clean_assignment a
  ON a.customer_id = i.customer_id AND a.start_date <= i.invoice_issued_date
 AND (a.end_date IS NULL OR i.invoice_issued_date <= a.end_date)
