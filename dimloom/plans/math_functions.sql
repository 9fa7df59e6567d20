-- with: clean_cdr
SELECT cdr_id, duration_s, CAST(((cdr_id % 10) + 10) % 10 AS INTEGER) AS bucket,
       abs(duration_s) AS abs_duration_s, CAST(80 + ((cdr_id % 41) + 41) % 41 AS INTEGER) AS factor_pct,
       CAST(quantity * (80 + ((cdr_id % 41) + 41) % 41) / 100 AS DECIMAL(16,5)) AS scaled_quantity
FROM (SELECT *, CAST(floor(date_diff('microsecond', usage_start, usage_end) / 1000000.0) AS BIGINT) AS duration_s
      FROM clean_cdr)
