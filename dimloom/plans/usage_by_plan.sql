-- with: clean_cdr, clean_assignment
-- Each record picks its plan for itself.
WITH picked AS (
    SELECT r.*, (SELECT arg_max(a.product_id, (a.start_date, a.cust_prod_id)) FROM clean_assignment a
                 WHERE a.customer_id = r.customer_id AND a.start_date <= CAST(r.usage_start AS DATE)
                   AND (a.end_date IS NULL OR CAST(r.usage_start AS DATE) <= a.end_date)) AS product_id
    FROM clean_cdr r)
SELECT CAST(date_trunc('month', usage_start) AS DATE) AS month, product_id, service_id, count(*) AS n_records,
       count(DISTINCT customer_id) AS n_customers,
       CAST(COALESCE(sum(quantity), 0) AS DECIMAL(18,3)) AS total_quantity,
       CAST(COALESCE(sum(revenue), 0) AS DECIMAL(18,4)) AS total_revenue
FROM picked GROUP BY ALL
