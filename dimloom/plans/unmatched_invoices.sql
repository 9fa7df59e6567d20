-- with: clean_invoice, clean_assignment
SELECT billing_id, customer_id, invoice_issued_date, n_matches,
       CASE WHEN n_matches = 0 THEN 'unmatched' ELSE 'multiple' END AS problem
FROM (SELECT i.billing_id, i.customer_id, i.invoice_issued_date,
             (SELECT count(*) FROM clean_assignment a
              WHERE a.customer_id = i.customer_id AND a.start_date <= i.invoice_issued_date
                AND (a.end_date IS NULL OR i.invoice_issued_date <= a.end_date))::BIGINT AS n_matches
      FROM clean_invoice i)
WHERE n_matches <> 1
