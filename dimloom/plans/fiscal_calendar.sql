SELECT invoice_issued_date,
       CAST(((month(invoice_issued_date) - 4 + 12) % 12) + 1 AS INTEGER) AS fiscal_month,
       CAST((((month(invoice_issued_date) - 4 + 12) % 12)) // 3 + 1 AS INTEGER) AS fiscal_quarter,
       CAST(CASE WHEN month(invoice_issued_date) >= 4 THEN year(invoice_issued_date) + 1
                 ELSE year(invoice_issued_date) END AS INTEGER) AS fiscal_year
FROM (SELECT DISTINCT invoice_issued_date FROM invoice_feed)
