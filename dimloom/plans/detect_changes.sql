-- with: customer_rows
-- The current version before the day carries the latest state delivered before it.
WITH before_day AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY last_updated DESC) AS rn
                 FROM customer_rows WHERE extracted_at < TIMESTAMP '2025-06-02 00:00:00') WHERE rn = 1),
snapshot AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY last_updated DESC) AS rn
                 FROM customer_rows WHERE extracted_at < TIMESTAMP '2025-06-03 00:00:00') WHERE rn = 1
    AND customer_id IN (SELECT customer_id FROM customer_rows
                        WHERE CAST(extracted_at AS DATE) = DATE '2025-06-02'))
SELECT s.customer_id,
       CASE WHEN c.customer_id IS NULL THEN 'new'
            WHEN s.msisdn IS DISTINCT FROM c.msisdn OR s.region IS DISTINCT FROM c.region
              OR s.customer_type IS DISTINCT FROM c.customer_type THEN 'changed'
            ELSE 'unchanged' END AS change_type,
       CASE WHEN c.customer_id IS NULL THEN CAST([] AS VARCHAR[])
            ELSE list_filter([CASE WHEN s.msisdn IS DISTINCT FROM c.msisdn THEN 'msisdn' END,
                              CASE WHEN s.region IS DISTINCT FROM c.region THEN 'region' END,
                              CASE WHEN s.customer_type IS DISTINCT FROM c.customer_type THEN 'customer_type' END],
                             lambda x: x IS NOT NULL) END AS changed_columns
FROM snapshot s LEFT JOIN before_day c ON c.customer_id = s.customer_id
