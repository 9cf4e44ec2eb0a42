WITH RECURSIVE edges AS (
    SELECT ind_item, dep_item, confidence FROM strong_rules WHERE hierarchy_level = 'sku'
), paths(from_sku, to_sku, hops, product) AS (
    SELECT ind_item, dep_item, 1, confidence FROM edges
    UNION ALL
    SELECT from_sku, dep_item, hops + 1, max(product * confidence)
    FROM paths JOIN edges ON ind_item = to_sku
    WHERE dep_item <> from_sku AND hops < (SELECT count(DISTINCT ind_item) FROM edges)
    GROUP BY from_sku, dep_item, hops
)
SELECT from_sku, to_sku, min(hops) AS min_hops, max(product) AS best_confidence FROM paths GROUP BY ALL
