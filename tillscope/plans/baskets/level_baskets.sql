-- The distinct groups in each order's basket, at every level of the hierarchy.
SELECT DISTINCT transaction_id, hierarchy_level, item
FROM (
    SELECT transaction_id, unnest(['hier1_type', 'product_line', 'sku']) AS hierarchy_level,
        unnest([hier1_type, product_line, sku]) AS item
    FROM retail_lines JOIN product_catalog USING (sku)
)
WHERE item IS NOT NULL
