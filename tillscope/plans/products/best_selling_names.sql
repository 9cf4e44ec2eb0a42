WITH names AS (
    SELECT t.sku, e.item_name, coalesce(sum(t.sku_qty * t.sku_baseprice), 0) AS name_gross
    FROM transaction_master t JOIN order_export e USING (row_seq)
    WHERE t.sku <> '' AND e.item_name IS NOT NULL
    GROUP BY ALL
)
SELECT sku, item_name, name_gross, count(*) OVER (PARTITION BY sku) AS name_count, category AS product_h1
FROM names JOIN name_categories USING (item_name)
QUALIFY row_number() OVER (PARTITION BY sku ORDER BY name_gross DESC, item_name) = 1
