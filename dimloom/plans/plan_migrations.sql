-- with: clean_assignment
WITH ordered AS (
    SELECT *, lag(product_id) OVER (PARTITION BY customer_id ORDER BY start_date, cust_prod_id) AS before
    FROM clean_assignment WHERE end_date IS NULL OR end_date >= start_date)
SELECT CAST(date_trunc('month', o.start_date) AS DATE) AS month, o.before AS from_product_id,
       o.product_id AS to_product_id, count(*) AS n_moves, count(DISTINCT o.customer_id) AS n_customers,
       CAST(sum(t.monthly_fee - f.monthly_fee) AS DECIMAL(18,2)) AS fee_change
FROM ordered o LEFT JOIN tariff_plan f ON f.product_id = o.before
LEFT JOIN tariff_plan t ON t.product_id = o.product_id
WHERE o.before <> o.product_id GROUP BY ALL
