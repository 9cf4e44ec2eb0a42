WITH owned AS (
    SELECT DISTINCT email, hier1_type FROM transaction_master JOIN product_catalog USING (sku)
)
SELECT o.email, r.*, s.* EXCLUDE (email), billing_province
FROM owned o
JOIN basket_correlations r ON ind_item = o.hier1_type
JOIN customer_category_stats s ON s.email = o.email
JOIN customer_master m ON m.email = o.email
WHERE ind_item <> dep_item AND cross_count > 5 AND confidence > 0.5
    AND NOT EXISTS (SELECT 1 FROM owned d WHERE d.email = o.email AND d.hier1_type = dep_item)
