WITH covered AS (
    SELECT event_name, sku FROM promo_products WHERE sku NOT IN ('', 'All')
    UNION
    SELECT event_name, c.sku FROM promo_products p, product_catalog c WHERE p.sku = 'All'
)
SELECT event_name, sku, sku IN (SELECT sku FROM product_catalog) AS in_catalog
FROM covered WHERE event_name IS NOT NULL
