WITH levels AS (
    SELECT hierarchy_level, count(DISTINCT transaction_id) AS baskets FROM level_baskets GROUP BY ALL
)
SELECT r.*, confidence / (dep_count / baskets) AS lift
FROM level_rules r JOIN levels USING (hierarchy_level)
WHERE ind_item <> dep_item AND cross_count > 5 AND confidence > 0.5
