SELECT sku, created_timestamp::DATE AS sale_date, coalesce(sum(sku_qty), 0)::BIGINT AS sku_qty,
    coalesce(sum(sku_revenue), 0) AS sku_revenue
FROM transaction_master WHERE created_timestamp IS NOT NULL GROUP BY ALL
