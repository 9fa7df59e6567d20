-- with: clean_invoice
SELECT * FROM clean_invoice
