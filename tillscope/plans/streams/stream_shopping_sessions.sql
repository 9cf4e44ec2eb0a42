WITH moments AS (
    SELECT *, created_timestamp > lag(created_timestamp) OVER in_time + INTERVAL 30 MINUTE AS follows_pause
    FROM order_export
    WHERE transaction_id IS NOT NULL AND created_timestamp IS NOT NULL AND sku_baseprice >= 0 AND email <> 'NotRecorded'
    WINDOW in_time AS (PARTITION BY email ORDER BY created_timestamp)
), numbered AS (
    SELECT *, count(*) FILTER (follows_pause) OVER (PARTITION BY email ORDER BY created_timestamp) AS session_no
    FROM moments
)
SELECT email, min(created_timestamp) AS session_start, max(created_timestamp) AS session_end,
    count(DISTINCT transaction_id) AS orders, count(*) AS line_count,
    coalesce(sum(sku_qty * sku_baseprice::DECIMAL(38, 2)), 0) AS gross
FROM numbered GROUP BY email, session_no
