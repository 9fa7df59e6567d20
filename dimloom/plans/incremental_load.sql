SELECT cdr_id, customer_id, service_id, CAST(usage_start AS TIMESTAMP) AS usage_start,
       CAST(usage_end AS TIMESTAMP) AS usage_end, quantity, charge, CAST(received_at AS TIMESTAMP) AS received_at
FROM cdrs
WHERE received_at > TIMESTAMP '2025-09-01 00:00:00' AND received_at <= (SELECT max(received_at) FROM cdrs)
