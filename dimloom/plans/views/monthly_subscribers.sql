-- with: report_months, clean_customer
-- Customers active on at least one day of each month.
SELECT m.month, count(c.customer_id)::BIGINT AS subscribers
FROM report_months m LEFT JOIN clean_customer c
  ON c.activation_date <= last_day(m.month)
 AND (c.deactivation_date IS NULL OR c.deactivation_date > greatest(m.month, c.activation_date))
GROUP BY m.month
