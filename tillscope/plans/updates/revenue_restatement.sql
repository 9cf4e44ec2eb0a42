WITH sides AS (
    SELECT false AS merged, * FROM transaction_master
    UNION ALL
    SELECT true, * EXCLUDE (origin) FROM transaction_master_upsert
)
SELECT created_timestamp::DATE AS sale_date,
    count(DISTINCT transaction_id) FILTER (NOT merged) AS orders_before,
    count(DISTINCT transaction_id) FILTER (merged) AS orders_after,
    coalesce(sum(sku_qty) FILTER (NOT merged), 0)::BIGINT AS units_before,
    coalesce(sum(sku_qty) FILTER (merged), 0)::BIGINT AS units_after,
    coalesce(sum(sku_revenue) FILTER (NOT merged), 0) AS revenue_before,
    coalesce(sum(sku_revenue) FILTER (merged), 0) AS revenue_after
FROM sides
WHERE created_timestamp IS NOT NULL AND transaction_id IN (SELECT transaction_id FROM order_reexports)
GROUP BY ALL
