WITH keyed AS (
    SELECT trim(regexp_replace(lower(billing_name), '[ \t\r\n]+', ' ', 'g'), ' ') AS name_key,
        trim(regexp_replace(lower(email), '[ \t\r\n]+', ' ', 'g'), ' ') AS email_key, transaction_id
    FROM order_export
)
SELECT name_key, email_key, count(*) OVER (PARTITION BY name_key) AS num_emails,
    count(DISTINCT transaction_id) AS order_count
FROM keyed
WHERE name_key <> '' AND email_key NOT IN ('', 'notrecorded')
GROUP BY name_key, email_key
QUALIFY num_emails > 1
