-- with: clean_customer, dim_customer, clean_assignment, clean_invoice, clean_cdr
WITH v AS (SELECT customer_id, count(*) AS n FROM dim_customer GROUP BY customer_id),
p AS (SELECT a.customer_id, list_sort(list(DISTINCT t.product_code)) AS codes
      FROM clean_assignment a JOIN tariff_plan t ON t.product_id = a.product_id
      WHERE a.end_date IS NULL GROUP BY a.customer_id),
i AS (SELECT customer_id, count(*) AS n, sum(total_charge) AS billed,
             sum(total_charge - amount_paid) AS outstanding
      FROM clean_invoice GROUP BY customer_id),
u AS (SELECT customer_id, max(d) AS last_date,
             count(DISTINCT d) FILTER (WHERE d >= DATE '2025-06-12') AS days,
             sum(revenue) FILTER (WHERE d >= DATE '2025-06-12') AS revenue
      FROM (SELECT customer_id, CAST(usage_start AS DATE) AS d, revenue FROM clean_cdr)
      WHERE d < DATE '2025-09-10' GROUP BY customer_id)
SELECT c.customer_id, c.customer_type, c.region, c.activation_date,
       c.deactivation_date IS NULL OR c.deactivation_date > DATE '2025-09-10' AS is_active,
       coalesce(v.n, 0) AS n_versions, coalesce(p.codes, []) AS plan_codes, coalesce(i.n, 0) AS n_invoices,
       CAST(coalesce(i.billed, 0) AS DECIMAL(18,2)) AS billed,
       CAST(coalesce(i.outstanding, 0) AS DECIMAL(18,2)) AS outstanding,
       coalesce(u.days, 0) AS usage_days, CAST(coalesce(u.revenue, 0) AS DECIMAL(18,4)) AS usage_revenue,
       u.last_date AS last_usage_date
FROM clean_customer c LEFT JOIN v USING (customer_id) LEFT JOIN p USING (customer_id)
LEFT JOIN i USING (customer_id) LEFT JOIN u USING (customer_id)
