-- with: dim_customer
SELECT customer_id, n_current, n_gaps, n_overlaps, open_end_ok FROM (
  SELECT customer_id,
         count(*) FILTER (WHERE is_current)::BIGINT AS n_current,
         count(*) FILTER (WHERE effective_from > prev_to + 1)::BIGINT AS n_gaps,
         count(*) FILTER (WHERE effective_from <= prev_to)::BIGINT AS n_overlaps,
         coalesce(bool_and(effective_to = DATE '9999-12-31') FILTER (WHERE is_current), false) AS open_end_ok
  FROM (SELECT *, lag(effective_to) OVER (PARTITION BY customer_id ORDER BY effective_from) AS prev_to FROM dim_customer)
  GROUP BY customer_id)
WHERE n_current <> 1 OR n_gaps > 0 OR n_overlaps > 0 OR NOT open_end_ok
