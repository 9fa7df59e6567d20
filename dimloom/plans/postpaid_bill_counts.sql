-- with: clean_customer, clean_assignment, clean_invoice
SELECT c.customer_id, c.customer_name, p.product_code,
       (SELECT count(*) FROM clean_invoice i WHERE i.customer_id = c.customer_id)::BIGINT AS n_bills
FROM clean_customer c
JOIN clean_assignment a ON a.customer_id = c.customer_id AND a.is_current
JOIN tariff_plan p ON p.product_id = a.product_id
WHERE c.customer_type = 'Postpaid'
