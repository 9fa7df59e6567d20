-- with: clean_assignment, dim_customer, dim_product
-- Assignments joined to every version of their customer, with plan and date keys.
SELECT row_number() OVER (ORDER BY a.cust_prod_id, v.effective_from) AS cust_prod_sk,
       a.cust_prod_id, a.customer_id, v.effective_from, v.effective_to, v.cust_sk, p.product_sk,
       a.start_date, a.end_date, a.is_current,
       CAST(strftime(a.start_date, '%Y%m%d') AS INTEGER) AS start_date_sk,
       CASE WHEN a.end_date BETWEEN DATE '2020-01-01' AND DATE '2026-12-31'
            THEN CAST(strftime(a.end_date, '%Y%m%d') AS INTEGER) END AS end_date_sk
FROM clean_assignment a
JOIN dim_customer v ON v.customer_id = a.customer_id
JOIN dim_product p ON p.product_id = a.product_id
WHERE a.start_date BETWEEN DATE '2020-01-01' AND DATE '2026-12-31'
