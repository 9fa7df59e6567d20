-- with: clean_cdr
-- Every two calls of a customer are compared.
WITH calls AS (
    SELECT r.* FROM clean_cdr r JOIN network_service s ON s.service_id = r.service_id
    WHERE s.unit_of_measure = 'MIN' AND r.usage_end > r.usage_start)
SELECT a.customer_id, a.cdr_id AS first_id, b.cdr_id AS second_id, a.service_id AS first_service_id,
       b.service_id AS second_service_id, b.usage_start AS overlap_start,
       least(a.usage_end, b.usage_end) AS overlap_end
FROM calls a JOIN calls b ON a.customer_id = b.customer_id AND b.usage_start < a.usage_end
 AND (a.usage_start < b.usage_start OR (a.usage_start = b.usage_start AND a.cdr_id < b.cdr_id))
