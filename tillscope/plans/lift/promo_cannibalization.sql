WITH categories AS (
    SELECT DISTINCT event_name, hier1_type FROM promo_product_scope JOIN product_catalog USING (sku)
), sold AS (
    SELECT p.event_name, sku_qty, created_timestamp::DATE AS day,
        CASE WHEN s.sku IS NOT NULL THEN 'promoted' WHEN k.hier1_type IS NOT NULL THEN 'same_category'
            ELSE 'other' END AS sku_set
    FROM first_promo_definition p
    JOIN retail_lines l ON created_timestamp::DATE BETWEEN start_date - 7 AND end_date + 7
    LEFT JOIN product_catalog c ON c.sku = l.sku
    LEFT JOIN promo_product_scope s ON s.event_name = p.event_name AND s.sku = l.sku
    LEFT JOIN categories k ON k.event_name = p.event_name AND k.hier1_type = c.hier1_type
), sets AS (
    SELECT *, unnest(['promoted', 'same_category', 'other']) AS sku_set FROM first_promo_definition
)
SELECT event_name, sku_set,
    coalesce(sum(sku_qty) FILTER (day < start_date), 0)::BIGINT AS pre_units,
    coalesce(sum(sku_qty) FILTER (day BETWEEN start_date AND end_date), 0)::BIGINT AS during_units,
    coalesce(sum(sku_qty) FILTER (day > end_date), 0)::BIGINT AS post_units,
    (pre_units + post_units) * event_length / 14 AS expected_units,
    CASE WHEN expected_units > 0 THEN during_units / expected_units - 1 END AS qty_lift
FROM sets LEFT JOIN sold USING (event_name, sku_set)
GROUP BY event_name, sku_set, event_length
