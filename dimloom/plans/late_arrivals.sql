-- with: clean_cdr
SELECT CAST(date_trunc('month', CAST(usage_start AS DATE)) AS DATE) AS month, count(*)::BIGINT AS n_records,
       count(*) FILTER (WHERE CAST(received_at AS DATE) - CAST(usage_start AS DATE) > 1)::BIGINT AS n_late,
       CAST(max(CAST(received_at AS DATE) - CAST(usage_start AS DATE)) AS INTEGER) AS max_delay_days
FROM clean_cdr GROUP BY 1
