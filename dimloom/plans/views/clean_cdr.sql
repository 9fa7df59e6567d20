-- One row per usage record id; copies are identical.
SELECT cdr_id, customer_id, service_id, CAST(usage_start AS TIMESTAMP) AS usage_start,
       CAST(usage_end AS TIMESTAMP) AS usage_end, quantity, charge AS revenue,
       CAST(received_at AS TIMESTAMP) AS received_at
FROM (SELECT *, row_number() OVER (PARTITION BY cdr_id ORDER BY received_at) AS rn FROM cdrs)
WHERE rn = 1
