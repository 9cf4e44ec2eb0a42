WITH placements AS (
    SELECT DISTINCT transaction_id, created_timestamp FROM order_export
    WHERE transaction_id IS NOT NULL AND created_timestamp IS NOT NULL
), followups AS (
    SELECT DISTINCT transaction_id, exported_at FROM order_reexports WHERE transaction_id IS NOT NULL
)
SELECT coalesce(p.transaction_id, f.transaction_id) AS transaction_id, created_timestamp, exported_at,
    CASE WHEN created_timestamp IS NULL THEN 'followup_only' WHEN exported_at IS NULL THEN 'order_only'
        ELSE 'matched' END AS status,
    (exported_at::DATE - created_timestamp::DATE)::INT AS days_after
FROM placements p FULL JOIN followups f ON p.transaction_id = f.transaction_id
    AND exported_at BETWEEN created_timestamp AND created_timestamp + INTERVAL 180 DAY
