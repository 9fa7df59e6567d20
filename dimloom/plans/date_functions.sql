-- with: clean_invoice
SELECT billing_id, CAST(strftime(invoice_issued_date, '%Y%m%d') AS INTEGER) AS date_sk,
       CAST(date_trunc('month', billing_period_start) AS DATE) AS month_start,
       last_day(billing_period_start) AS month_end,
       dayname(invoice_issued_date) AS day_name,
       CAST(dayofweek(invoice_issued_date) + 1 AS INTEGER) AS day_of_week,
       CAST(billing_period_end - billing_period_start + 1 AS INTEGER) AS period_days,
       CAST(payment_date - invoice_issued_date AS INTEGER) AS days_to_payment,
       CAST(billing_period_start + INTERVAL 1 MONTH AS DATE) AS next_period_start
FROM clean_invoice
