-- with: report_months, clean_customer
SELECT month, opening, churned,
       CASE WHEN opening > 0 THEN CAST(churned AS DOUBLE) / opening END AS rate
FROM (SELECT m.month,
             count(c.customer_id)::BIGINT AS opening,
             count(c.customer_id) FILTER (WHERE c.deactivation_date <= last_day(m.month))::BIGINT AS churned
      FROM report_months m LEFT JOIN clean_customer c
        ON c.activation_date < m.month AND (c.deactivation_date IS NULL OR c.deactivation_date >= m.month)
      GROUP BY m.month)
