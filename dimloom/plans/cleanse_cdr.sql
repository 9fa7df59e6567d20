-- with: clean_cdr
SELECT * FROM clean_cdr
