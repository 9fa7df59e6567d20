-- Every delivered CRM row with cleaned text.
SELECT customer_id,
       regexp_replace(regexp_replace(msisdn, '\s', '', 'g'), '^\+', '') AS msisdn,
       trim(customer_name) AS customer_name,
       upper(substr(trim(region), 1, 1)) || lower(substr(trim(region), 2)) AS region,
       CASE WHEN lower(trim(customer_type)) = 'prepaid' THEN 'Prepaid'
            WHEN lower(trim(customer_type)) = 'postpaid' THEN 'Postpaid'
            ELSE trim(customer_type) END AS customer_type,
       activation_date, deactivation_date,
       CAST(last_updated AS TIMESTAMP) AS last_updated,
       CAST(extracted_at AS TIMESTAMP) AS extracted_at
FROM subscriber_feed
