-- with: clean_cdr
SELECT r.cdr_id, r.service_id, r.quantity, s.unit_price,
       CAST(round(r.quantity * s.unit_price, 4) AS DECIMAL(10,4)) AS rated_charge, r.revenue AS charge
FROM clean_cdr r JOIN network_service s ON s.service_id = r.service_id
