-- A rule for every ordered pair of groups that share a basket, at every level of the hierarchy.
WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY hierarchy_level, item) AS baskets FROM level_baskets
)
SELECT hierarchy_level, a.item AS ind_item, a.baskets AS ind_count, b.item AS dep_item, count(*) AS cross_count,
    count(*) / a.baskets AS confidence, b.baskets AS dep_count
FROM items a JOIN items b USING (hierarchy_level, transaction_id)
GROUP BY hierarchy_level, a.item, a.baskets, b.item, b.baskets
