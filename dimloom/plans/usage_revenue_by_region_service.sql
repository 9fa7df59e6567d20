-- with: usage_fact, dim_customer, dim_service
SELECT v.region, s.service_name, count(DISTINCT f.customer_id) AS n_customers,
       CAST(sum(f.total_quantity) AS DECIMAL(18,3)) AS total_quantity,
       CAST(sum(f.total_revenue) AS DECIMAL(18,4)) AS total_revenue
FROM usage_fact f
JOIN dim_customer v ON v.cust_sk = f.cust_sk
JOIN dim_service s ON s.service_sk = f.service_sk
GROUP BY v.region, s.service_name
