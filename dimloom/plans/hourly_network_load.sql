-- with: clean_cdr
SELECT s.service_name, CAST(hour(r.usage_start) AS INTEGER) AS hour, count(*)::BIGINT AS n_records,
       CAST(sum(r.quantity) AS DECIMAL(18,3)) AS total_quantity
FROM clean_cdr r JOIN network_service s ON s.service_id = r.service_id
GROUP BY 1, 2
