-- with: customer_rows
-- Latest cleaned record per customer.
SELECT customer_id, msisdn, customer_name, region, customer_type,
       activation_date, deactivation_date, last_updated
FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY last_updated DESC) AS rn
      FROM customer_rows)
WHERE rn = 1
