-- with: clean_invoice, billing_fact, clean_cdr, usage_fact, dim_customer
WITH b AS (SELECT i.billing_id, i.total_charge, f.n FROM clean_invoice i
           LEFT JOIN (SELECT billing_id, count(*) AS n FROM billing_fact GROUP BY billing_id) f
             ON f.billing_id = i.billing_id),
bill AS (SELECT 'billing' AS measure,
                CAST(coalesce(sum(total_charge), 0) AS DECIMAL(18,4)) AS source_total,
                CAST(coalesce(sum(total_charge * n), 0) AS DECIMAL(18,4)) AS fact_total,
                CAST(coalesce(sum(total_charge) FILTER (WHERE n IS NULL), 0) AS DECIMAL(18,4)) AS rejected_total,
                CAST(coalesce(sum(total_charge * (n - 1)) FILTER (WHERE n > 1), 0) AS DECIMAL(18,4)) AS duplicated_total
         FROM b),
src AS (SELECT CAST(coalesce(sum(revenue), 0) AS DECIMAL(18,4)) AS s FROM clean_cdr),
fct AS (SELECT CAST(coalesce(sum(total_revenue), 0) AS DECIMAL(18,4)) AS f FROM usage_fact),
kept AS (SELECT r.revenue FROM clean_cdr r
         JOIN network_service s ON s.service_id = r.service_id
         JOIN dim_customer v ON v.customer_id = r.customer_id
          AND CAST(r.usage_start AS DATE) BETWEEN v.effective_from AND v.effective_to
         WHERE CAST(r.usage_start AS DATE) BETWEEN DATE '2020-01-01' AND DATE '2026-12-31'),
usage AS (SELECT 'usage' AS measure, src.s AS source_total, fct.f AS fact_total,
                 CAST(src.s - (SELECT coalesce(sum(revenue), 0) FROM kept) AS DECIMAL(18,4)) AS rejected_total,
                 CAST(0 AS DECIMAL(18,4)) AS duplicated_total
          FROM src, fct)
SELECT *, source_total = fact_total - duplicated_total + rejected_total AS balanced FROM bill
UNION ALL
SELECT *, source_total = fact_total - duplicated_total + rejected_total FROM usage
