-- with: clean_customer
SELECT CAST(date_trunc('month', activation_date) AS DATE) AS month, region, customer_type,
       count(*)::BIGINT AS n_new
FROM clean_customer GROUP BY 1, 2, 3
