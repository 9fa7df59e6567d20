-- with: clean_customer
WITH old AS (SELECT customer_id, row_number() OVER (ORDER BY customer_id) AS sk
             FROM clean_customer WHERE activation_date < DATE '2023-01-01'),
     new AS (SELECT customer_id FROM clean_customer WHERE customer_id NOT IN (SELECT customer_id FROM old))
SELECT customer_id, CAST(sk AS BIGINT) AS sk, false AS is_new FROM old
UNION ALL
SELECT customer_id, CAST((SELECT coalesce(max(sk), 0) FROM old) + row_number() OVER (ORDER BY customer_id) AS BIGINT), true
FROM new
