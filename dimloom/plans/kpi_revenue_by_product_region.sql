-- with: billing_fact, bridge, dim_product, dim_customer
SELECT CAST(date_trunc('month', f.invoice_issued_date) AS DATE) AS month, p.product_code, v.region,
       count(*)::BIGINT AS n_invoices, CAST(sum(f.total_charge) AS DECIMAL(18,2)) AS billed,
       CAST(sum(f.amount_paid) AS DECIMAL(18,2)) AS paid
FROM billing_fact f
JOIN bridge b ON b.cust_prod_sk = f.cust_prod_sk
JOIN dim_product p ON p.product_sk = b.product_sk
JOIN dim_customer v ON v.cust_sk = f.cust_sk
GROUP BY 1, 2, 3
