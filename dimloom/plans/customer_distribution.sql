-- with: clean_customer
SELECT customer_type, region, count(*)::BIGINT AS n_customers,
       count(*) FILTER (WHERE deactivation_date IS NULL)::BIGINT AS n_active
FROM clean_customer GROUP BY customer_type, region
ORDER BY n_customers DESC, customer_type ASC NULLS LAST, region ASC NULLS LAST
