WITH firsts AS (
    SELECT sku, first(item_name ORDER BY row_seq) AS item_name,
        first(item_name ORDER BY row_seq) FILTER (item_name IS NOT NULL) AS common_text_desc
    FROM order_export WHERE sku <> '' GROUP BY sku
)
SELECT coalesce(family, 'OTHER') AS product_h0, coalesce(category, 'OTHER') AS product_h1, sku, common_text_desc
FROM firsts LEFT JOIN name_categories USING (item_name) LEFT JOIN category_families USING (category)
