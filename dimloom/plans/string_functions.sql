-- with: clean_customer
SELECT customer_id, right('000000000000' || CAST(customer_id AS VARCHAR), 12) AS padded_id,
       upper(left(region, 3)) AS region_code, upper(customer_name) AS name_upper,
       upper(left(region, 3)) || '-' || right('000000000000' || CAST(customer_id AS VARCHAR), 12) AS label,
       CAST(length(customer_name) AS INTEGER) AS name_length
FROM clean_customer
