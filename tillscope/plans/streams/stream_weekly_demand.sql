SELECT sku, created_timestamp::DATE - back::INT AS window_start, count(*) AS line_count,
    coalesce(sum(sku_qty), 0)::BIGINT AS units, coalesce(sum(sku_qty * sku_baseprice), 0) AS gross
FROM order_export, generate_series(0, 6) AS days(back)
WHERE sku IS NOT NULL AND created_timestamp IS NOT NULL AND sku_baseprice >= 0
GROUP BY ALL
