WITH owned AS (
    SELECT DISTINCT email, sku FROM transaction_master
), best_rules AS (
    SELECT email, dep_item, ind_item, cross_count, confidence
    FROM owned o JOIN strong_rules ON ind_item = o.sku AND hierarchy_level = 'sku'
    WHERE NOT EXISTS (SELECT 1 FROM owned d WHERE d.email = o.email AND d.sku = dep_item)
    QUALIFY row_number() OVER (PARTITION BY email, dep_item ORDER BY confidence DESC, cross_count DESC, ind_item) = 1
)
SELECT email,
    (row_number() OVER (PARTITION BY email ORDER BY confidence DESC, cross_count DESC, dep_item))::INT
        AS suggestion_rank,
    dep_item, ind_item, cross_count, confidence, hier1_type, product_line, common_text_desc
FROM best_rules JOIN product_catalog c ON c.sku = dep_item LEFT JOIN product_master p ON p.sku = dep_item
QUALIFY suggestion_rank <= 3
