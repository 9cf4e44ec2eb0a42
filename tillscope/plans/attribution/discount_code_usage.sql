WITH firsts AS (
    SELECT upper(trim(discount_code, ' ')) AS code, transaction_id, email, created_timestamp::DATE AS day
    FROM transaction_master
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY row_seq) = 1
), offers AS (
    SELECT upper(trim(code, ' ')) AS code, p.event_name, p.start_date, p.end_date
    FROM promo_sheet JOIN promo_plan_load p USING (row_seq) WHERE status = 'ok'
)
SELECT code, count(o.event_name) > 0 AS planned, count(DISTINCT transaction_id) AS orders,
    count(DISTINCT transaction_id) FILTER (day BETWEEN start_date AND end_date) AS in_window_orders,
    count(DISTINCT transaction_id) FILTER (day BETWEEN start_date AND end_date AND a.email IS NOT NULL)
        AS invited_orders,
    CASE WHEN planned THEN count(DISTINCT transaction_id) - in_window_orders ELSE 0 END AS leaked_orders
FROM firsts f
LEFT JOIN offers o USING (code)
LEFT JOIN audience_unpivot a ON a.event_name = o.event_name AND a.email = f.email
WHERE code NOT IN ('', 'NONE')
GROUP BY code
