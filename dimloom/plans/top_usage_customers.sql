-- with: clean_cdr
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, customer_id) AS INTEGER) AS rank,
       customer_id, revenue, n_records
FROM (SELECT customer_id, CAST(coalesce(sum(revenue), 0) AS DECIMAL(18,4)) AS revenue,
             count(*)::BIGINT AS n_records
      FROM clean_cdr GROUP BY customer_id)
ORDER BY revenue DESC, customer_id LIMIT 10
