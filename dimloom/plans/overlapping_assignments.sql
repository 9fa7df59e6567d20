-- with: clean_assignment
SELECT a.customer_id, a.cust_prod_id AS first_id, b.cust_prod_id AS second_id,
       CAST(least(coalesce(a.end_date, DATE '9999-12-31'), coalesce(b.end_date, DATE '9999-12-31'))
            - greatest(a.start_date, b.start_date) + 1 AS INTEGER) AS overlap_days
FROM clean_assignment a JOIN clean_assignment b
  ON a.customer_id = b.customer_id AND a.cust_prod_id < b.cust_prod_id
WHERE coalesce(a.end_date, DATE '9999-12-31') >= a.start_date
  AND coalesce(b.end_date, DATE '9999-12-31') >= b.start_date
  AND greatest(a.start_date, b.start_date)
      <= least(coalesce(a.end_date, DATE '9999-12-31'), coalesce(b.end_date, DATE '9999-12-31'))
