-- The keyword category of every item name in the export.
WITH keywords(strength, keyword, category) AS (
    VALUES (1, 'sunscreen', 'SUNSCREEN'), (2, 'moist', 'MOISTURIZER'), (3, 'lotion', 'LOTION'),
        (4, 'cooling', 'LOTION'), (5, 'wash', 'BODYWASH'), (6, 'clean', 'CLEANSER'), (7, 'scrub', 'SCRUB'),
        (8, 'lip', 'BALM'), (9, 'bundle', 'BUNDLE')
)
SELECT item_name, coalesce(arg_max(category, strength), 'OTHER') AS category
FROM (SELECT DISTINCT item_name FROM order_export) LEFT JOIN keywords ON contains(lower(item_name), keyword)
GROUP BY item_name
