-- with: monthly_subscribers, clean_invoice, usage_fact, dim_customer
SELECT s.month, CAST(coalesce(b.billed, 0) + coalesce(u.usage, 0) AS DECIMAL(18,4)) AS revenue,
       s.subscribers,
       CASE WHEN s.subscribers > 0
            THEN CAST(CAST(coalesce(b.billed, 0) + coalesce(u.usage, 0) AS DECIMAL(18,4)) AS DOUBLE) / s.subscribers END AS arpu
FROM monthly_subscribers s
LEFT JOIN (SELECT CAST(date_trunc('month', invoice_issued_date) AS DATE) AS month, sum(total_charge) AS billed
           FROM clean_invoice GROUP BY 1) b ON b.month = s.month
LEFT JOIN (SELECT CAST(date_trunc('month', f.usage_date) AS DATE) AS month, sum(f.total_revenue) AS usage
           FROM usage_fact f JOIN dim_customer v ON v.cust_sk = f.cust_sk
           WHERE v.customer_type = 'Prepaid' GROUP BY 1) u ON u.month = s.month
