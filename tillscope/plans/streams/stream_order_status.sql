SELECT transaction_id, exported_at, count(*) OVER (PARTITION BY transaction_id) AS version_count,
    count(*) AS line_count, coalesce(sum(sku_qty), 0)::BIGINT AS units,
    first(subtotal ORDER BY row_seq) FILTER (subtotal IS NOT NULL) AS subtotal,
    first(financial_status ORDER BY row_seq) FILTER (subtotal IS NOT NULL) AS financial_status
FROM (SELECT DISTINCT * FROM order_reexports)
WHERE transaction_id IS NOT NULL
GROUP BY transaction_id, exported_at
QUALIFY exported_at = max(exported_at) OVER (PARTITION BY transaction_id)
