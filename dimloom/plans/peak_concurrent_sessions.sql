-- with: clean_cdr
-- Counts sessions at every start and every midnight they span.
WITH s AS (SELECT service_id, usage_start, usage_end FROM clean_cdr WHERE usage_end > usage_start),
instants AS (
    SELECT service_id, usage_start AS t FROM s
    UNION
    SELECT service_id, CAST(unnest(generate_series(CAST(usage_start AS DATE) + INTERVAL 1 DAY,
                                                   usage_end - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) AS TIMESTAMP)
    FROM s WHERE CAST(usage_end - INTERVAL 1 MICROSECOND AS DATE) > CAST(usage_start AS DATE)),
counted AS (SELECT i.service_id, i.t, count(*) AS n FROM instants i JOIN s
              ON s.service_id = i.service_id AND s.usage_start <= i.t AND i.t < s.usage_end
            GROUP BY i.service_id, i.t)
SELECT service_id, CAST(t AS DATE) AS usage_date, max(n) AS peak_sessions,
       arg_min(t, (-n, t)) AS peak_at
FROM counted GROUP BY service_id, CAST(t AS DATE)
