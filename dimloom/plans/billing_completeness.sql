-- with: clean_assignment, clean_invoice
WITH periods AS (
SELECT a.cust_prod_id, a.customer_id, a.product_id, CAST(g.p AS DATE) AS billing_period_start,
       last_day(CAST(g.p AS DATE)) AS billing_period_end,
       CAST(last_day(CAST(g.p AS DATE)) + 1 AS DATE) AS invoice_issued_date, t.monthly_fee
FROM clean_assignment a
JOIN tariff_plan t ON t.product_id = a.product_id AND t.product_type = 'Postpaid'
CROSS JOIN LATERAL (SELECT CAST(date_trunc('month', a.start_date) AS DATE) + INTERVAL (k) MONTH AS p
                    FROM range(0, 100) r(k)) g
WHERE a.customer_id IN (SELECT customer_id FROM subscriber_feed)
  AND g.p < DATE '2025-09-10' AND (a.end_date IS NULL OR g.p < a.end_date)
), owed AS (
    SELECT customer_id, billing_period_start, count(*) AS n, sum(monthly_fee) AS amount FROM periods
    WHERE invoice_issued_date <= DATE '2025-09-10' GROUP BY ALL),
sent AS (
    SELECT customer_id, billing_period_start, count(*) AS n, sum(total_charge) AS amount FROM clean_invoice
    WHERE invoice_issued_date <= DATE '2025-09-10' GROUP BY ALL)
SELECT customer_id, billing_period_start, COALESCE(o.n, 0) AS n_expected, COALESCE(s.n, 0) AS n_invoiced,
       CAST(COALESCE(o.amount, 0) AS DECIMAL(18,2)) AS expected_fees,
       CAST(COALESCE(s.amount, 0) AS DECIMAL(18,2)) AS billed,
       CASE WHEN COALESCE(s.n, 0) < COALESCE(o.n, 0) THEN 'missing' ELSE 'excess' END AS problem
FROM owed o FULL JOIN sent s USING (customer_id, billing_period_start)
WHERE COALESCE(o.n, 0) <> COALESCE(s.n, 0)
