-- For every month end the latest state extracted by then, one month end at a time.
WITH month_ends AS (
    SELECT CAST(last_day(CAST(unnest(generate_series(DATE '2020-01-01', DATE '2025-08-01', INTERVAL 1 MONTH)) AS DATE)) AS DATE)
           AS month_end),
states AS (
    SELECT m.month_end, i.*, row_number() OVER (PARTITION BY m.month_end, i.billing_id
                                                ORDER BY i.extracted_at DESC) AS rn
    FROM month_ends m JOIN invoice_feed i ON CAST(i.extracted_at AS DATE) <= m.month_end),
aged AS (SELECT *, date_diff('day', invoice_issued_date, month_end) AS age FROM states
         WHERE rn = 1 AND amount_paid < total_charge)
SELECT month_end, CASE WHEN age <= 30 THEN '0-30' WHEN age <= 60 THEN '31-60'
                       WHEN age <= 90 THEN '61-90' ELSE 'over 90' END AS age_bucket,
       count(*) AS n_invoices, count(DISTINCT customer_id) AS n_customers,
       CAST(sum(total_charge - amount_paid) AS DECIMAL(18,2)) AS balance
FROM aged GROUP BY ALL
