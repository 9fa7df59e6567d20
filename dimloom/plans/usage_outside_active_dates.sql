-- with: clean_cdr, clean_customer
SELECT r.customer_id, count(*)::BIGINT AS n_records, CAST(sum(r.revenue) AS DECIMAL(18,4)) AS total_revenue
FROM clean_cdr r JOIN clean_customer c ON c.customer_id = r.customer_id
WHERE CAST(r.usage_start AS DATE) < c.activation_date
   OR (c.deactivation_date IS NOT NULL AND CAST(r.usage_start AS DATE) >= c.deactivation_date)
GROUP BY r.customer_id
