-- with: customer_rows
-- State of each customer on each of its load days: the latest row delivered by then.
SELECT customer_id, load_day, msisdn, region, customer_type
FROM (SELECT d.customer_id, d.load_day, r.msisdn, r.region, r.customer_type,
             row_number() OVER (PARTITION BY d.customer_id, d.load_day
                                ORDER BY r.last_updated DESC) AS rn
      FROM (SELECT DISTINCT customer_id, CAST(extracted_at AS DATE) AS load_day FROM customer_rows) d
      JOIN customer_rows r
        ON r.customer_id = d.customer_id AND CAST(r.extracted_at AS DATE) <= d.load_day)
WHERE rn = 1
