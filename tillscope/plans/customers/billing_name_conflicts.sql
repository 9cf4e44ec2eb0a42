SELECT email, billing_name, count(*) OVER (PARTITION BY email) AS num_billings
FROM (SELECT DISTINCT email, billing_name FROM order_export)
WHERE email IS NOT NULL AND billing_name IS NOT NULL
QUALIFY num_billings > 1
