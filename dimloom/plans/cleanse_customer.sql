-- with: clean_customer
SELECT * FROM clean_customer
