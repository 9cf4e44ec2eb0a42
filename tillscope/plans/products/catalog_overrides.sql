WITH merged AS (
    SELECT coalesce(p.sku, c.sku) AS sku, p.product_h1 AS keyword_h1, c.hier1_type AS catalog_h1,
        coalesce(c.hier1_type, p.product_h1, 'OTHER') AS category,
        CASE WHEN c.sku IS NULL THEN 'not_in_catalog' WHEN p.sku IS NULL THEN 'never_sold'
            WHEN c.hier1_type IS NULL THEN 'unlabelled' WHEN c.hier1_type = p.product_h1 THEN 'agrees'
            ELSE 'overridden' END AS status
    FROM product_master p FULL JOIN product_catalog c ON p.sku = c.sku
)
SELECT sku, keyword_h1, catalog_h1, category AS product_h1, coalesce(family, 'OTHER') AS product_h0, status,
    (SELECT count(*) FROM transaction_master t WHERE t.sku = merged.sku) AS line_count
FROM merged LEFT JOIN category_families USING (category)
