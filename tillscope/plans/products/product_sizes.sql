WITH sizes AS (
    SELECT sku,
        regexp_extract(common_text_desc, '(?i)([0-9]+(?:\.[0-9]+)?) ?(fl oz|oz|ml|g)(?:[^a-z]|$)', ['n', 'unit']) AS hit
    FROM product_master
), prices AS (
    SELECT sku, avg(sku_baseprice) AS avg_price FROM retail_lines GROUP BY sku
)
SELECT sku, try_cast(hit.n AS DOUBLE) AS size_value, nullif(lower(hit.unit), '') AS size_unit, avg_price,
    avg_price / nullif(size_value, 0) AS price_per_unit
FROM sizes LEFT JOIN prices USING (sku)
