-- with: usage_fact, dim_service, clean_customer
SELECT u.month, u.voice_minutes, u.data_mb, u.sms, s.subscribers,
       CASE WHEN s.subscribers > 0 THEN CAST(u.voice_minutes AS DOUBLE) / s.subscribers END AS mou,
       CASE WHEN s.subscribers > 0 THEN CAST(u.data_mb AS DOUBLE) / s.subscribers END AS mb_per_sub,
       CASE WHEN s.subscribers > 0 THEN CAST(u.sms AS DOUBLE) / s.subscribers END AS sms_per_sub
FROM (SELECT CAST(date_trunc('month', f.usage_date) AS DATE) AS month,
             CAST(coalesce(sum(f.total_quantity) FILTER (WHERE d.unit_of_measure = 'MIN'), 0) AS DECIMAL(18,3)) AS voice_minutes,
             CAST(coalesce(sum(f.total_quantity) FILTER (WHERE d.unit_of_measure = 'MB'), 0) AS DECIMAL(18,3)) AS data_mb,
             CAST(coalesce(sum(f.total_quantity) FILTER (WHERE d.unit_of_measure = 'SMS'), 0) AS DECIMAL(18,3)) AS sms
      FROM usage_fact f JOIN dim_service d ON d.service_sk = f.service_sk GROUP BY 1) u
JOIN (SELECT m.month, count(c.customer_id)::BIGINT AS subscribers
      FROM (SELECT DISTINCT CAST(date_trunc('month', usage_date) AS DATE) AS month FROM usage_fact) m
      LEFT JOIN clean_customer c
        ON c.activation_date <= last_day(m.month)
       AND (c.deactivation_date IS NULL OR c.deactivation_date > greatest(m.month, c.activation_date))
      GROUP BY m.month) s ON s.month = u.month
