SELECT CASE grouping(sale_month, hier1_type, sku)
        WHEN 0 THEN 'sku' WHEN 1 THEN 'category' WHEN 3 THEN 'month' ELSE 'total' END AS grain,
    sale_month, hier1_type, sku, count(DISTINCT transaction_id) AS orders, coalesce(sum(sku_qty), 0)::BIGINT AS units,
    coalesce(sum(sku_qty * sku_baseprice), 0) AS gross, coalesce(sum(sku_shipping_cost), 0) AS shipping_cost,
    coalesce(sum(sku_revenue), 0) AS revenue
FROM (SELECT *, date_trunc('month', created_timestamp)::DATE AS sale_month FROM transaction_master)
LEFT JOIN product_catalog USING (sku)
GROUP BY ROLLUP (sale_month, hier1_type, sku)
HAVING count(*) > 0
