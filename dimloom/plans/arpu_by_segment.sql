-- with: report_months, clean_customer, clean_invoice, dim_customer, usage_fact
WITH parts AS (
  SELECT CAST(date_trunc('month', i.invoice_issued_date) AS DATE) AS month, v.customer_type, v.region,
         coalesce(i.total_charge, 0) AS revenue, NULL AS customer_id
  FROM clean_invoice i JOIN dim_customer v ON v.customer_id = i.customer_id
   AND i.invoice_issued_date BETWEEN v.effective_from AND v.effective_to
  UNION ALL
  SELECT CAST(date_trunc('month', f.usage_date) AS DATE), v.customer_type, v.region,
         coalesce(f.total_revenue, 0), NULL
  FROM usage_fact f JOIN dim_customer v ON v.cust_sk = f.cust_sk WHERE v.customer_type = 'Prepaid'
  UNION ALL
  SELECT m.month, v.customer_type, v.region, 0, c.customer_id
  FROM report_months m JOIN dim_customer v
    ON v.effective_from <= last_day(m.month) AND v.effective_to >= m.month
  JOIN clean_customer c ON c.customer_id = v.customer_id
   AND greatest(m.month, v.effective_from, c.activation_date)
       <= least(last_day(m.month), v.effective_to, coalesce(c.deactivation_date - 1, DATE '9999-12-31')))
SELECT month, customer_type, region, CAST(sum(revenue) AS DECIMAL(18,4)) AS revenue,
       count(DISTINCT customer_id) AS subscribers,
       CASE WHEN count(DISTINCT customer_id) > 0
            THEN CAST(CAST(sum(revenue) AS DECIMAL(18,4)) AS DOUBLE) / count(DISTINCT customer_id) END AS arpu
FROM parts WHERE month BETWEEN DATE '2020-01-01' AND DATE '2025-09-01'
GROUP BY month, customer_type, region
