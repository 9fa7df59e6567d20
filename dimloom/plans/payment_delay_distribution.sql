-- with: clean_invoice
WITH delays AS (
  SELECT CAST(date_trunc('month', invoice_issued_date) AS DATE) AS issue_month,
         CASE WHEN payment_date IS NOT NULL AND amount_paid > 0
              THEN CAST(payment_date - invoice_issued_date AS INTEGER) END AS days_to_payment,
         count(*) AS n_invoices, CAST(sum(amount_paid) AS DECIMAL(18,2)) AS paid
  FROM clean_invoice GROUP BY 1, 2)
SELECT d.issue_month, d.days_to_payment, d.n_invoices, d.paid,
       CASE WHEN d.days_to_payment IS NOT NULL THEN CAST(
         (SELECT sum(e.n_invoices) FROM delays e
          WHERE e.issue_month = d.issue_month AND e.days_to_payment <= d.days_to_payment) AS DOUBLE)
         / (SELECT sum(e.n_invoices) FROM delays e WHERE e.issue_month = d.issue_month) END AS cumulative_share
FROM delays d
