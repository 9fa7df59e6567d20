-- Latest record per plan assignment with its current flag.
SELECT cust_prod_id, customer_id, product_id, start_date, end_date,
       end_date IS NULL AS is_current, CAST(last_updated AS TIMESTAMP) AS last_updated
FROM (SELECT *, row_number() OVER (PARTITION BY cust_prod_id ORDER BY last_updated DESC) AS rn
      FROM subscription_feed)
WHERE rn = 1
