-- with: clean_cdr, dim_customer, dim_service
-- Daily usage per customer, service and start day under the version in force.
SELECT u.customer_id, v.cust_sk, u.service_id, s.service_sk,
       CAST(strftime(u.usage_date, '%Y%m%d') AS INTEGER) AS date_sk,
       CAST(u.q AS DECIMAL(12,3)) AS total_quantity, CAST(u.r AS DECIMAL(12,4)) AS total_revenue,
       u.usage_date
FROM (SELECT customer_id, service_id, CAST(usage_start AS DATE) AS usage_date,
             sum(quantity) AS q, sum(revenue) AS r
      FROM clean_cdr
      WHERE CAST(usage_start AS DATE) BETWEEN DATE '2020-01-01' AND DATE '2026-12-31'
      GROUP BY customer_id, service_id, CAST(usage_start AS DATE)) u
JOIN dim_service s ON s.service_id = u.service_id
JOIN dim_customer v ON v.customer_id = u.customer_id
 AND u.usage_date BETWEEN v.effective_from AND v.effective_to
