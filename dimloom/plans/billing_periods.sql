-- with: clean_assignment
SELECT a.cust_prod_id, a.customer_id, a.product_id, CAST(g.p AS DATE) AS billing_period_start,
       last_day(CAST(g.p AS DATE)) AS billing_period_end,
       CAST(last_day(CAST(g.p AS DATE)) + 1 AS DATE) AS invoice_issued_date, t.monthly_fee
FROM clean_assignment a
JOIN tariff_plan t ON t.product_id = a.product_id AND t.product_type = 'Postpaid'
CROSS JOIN LATERAL (SELECT CAST(date_trunc('month', a.start_date) AS DATE) + INTERVAL (k) MONTH AS p
                    FROM range(0, 100) r(k)) g
WHERE a.customer_id IN (SELECT customer_id FROM subscriber_feed)
  AND g.p < DATE '2025-09-10' AND (a.end_date IS NULL OR g.p < a.end_date)
