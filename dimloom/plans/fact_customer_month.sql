-- with: report_months, clean_customer, clean_assignment, clean_invoice, clean_cdr, dim_customer
-- Every customer and month is looked at for itself.
WITH invoiced AS (
    SELECT customer_id, CAST(date_trunc('month', invoice_issued_date) AS DATE) AS month, count(*) AS n,
           sum(total_charge) AS billed, sum(amount_paid) AS paid FROM clean_invoice GROUP BY ALL),
used AS (
    SELECT customer_id, CAST(date_trunc('month', usage_start) AS DATE) AS month,
           count(DISTINCT CAST(usage_start AS DATE)) AS days, sum(revenue) AS revenue FROM clean_cdr GROUP BY ALL),
grid AS (
    SELECT m.month, c.customer_id, c.activation_date <= last_day(m.month)
           AND (c.deactivation_date IS NULL OR c.deactivation_date > greatest(m.month, c.activation_date)) AS is_active
    FROM report_months m CROSS JOIN clean_customer c)
SELECT g.month, g.customer_id, g.is_active, v.region, v.customer_type,
       (SELECT COALESCE(list_sort(list(DISTINCT a.product_id)), []) FROM clean_assignment a
        WHERE a.customer_id = g.customer_id AND a.start_date <= last_day(g.month)
          AND (a.end_date IS NULL OR a.end_date >= last_day(g.month))) AS product_ids,
       COALESCE(i.n, 0)::BIGINT AS n_invoices, COALESCE(i.billed, 0)::DECIMAL(18,2) AS billed,
       COALESCE(i.paid, 0)::DECIMAL(18,2) AS paid, COALESCE(u.days, 0)::BIGINT AS usage_days,
       COALESCE(u.revenue, 0)::DECIMAL(18,4) AS usage_revenue
FROM grid g
JOIN dim_customer v ON v.customer_id = g.customer_id AND last_day(g.month) BETWEEN v.effective_from AND v.effective_to
LEFT JOIN invoiced i ON i.customer_id = g.customer_id AND i.month = g.month
LEFT JOIN used u ON u.customer_id = g.customer_id AND u.month = g.month
WHERE g.is_active OR i.n > 0 OR u.days > 0
