-- with: clean_assignment
SELECT * FROM clean_assignment
