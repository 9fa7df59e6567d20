-- Latest state per invoice with its payment status.
SELECT billing_id, customer_id, billing_period_start, billing_period_end, total_charge,
       amount_paid, payment_date, invoice_issued_date,
       CASE WHEN amount_paid >= total_charge THEN 'Paid'
            WHEN amount_paid = 0 THEN 'Unpaid' ELSE 'Partial' END AS payment_status
FROM (SELECT *, row_number() OVER (PARTITION BY billing_id ORDER BY extracted_at DESC) AS rn
      FROM invoice_feed)
WHERE rn = 1
