WITH lines AS (
    SELECT *, created_timestamp < DATE '2024-07-01' AS earlier
    FROM transaction_master LEFT JOIN product_catalog USING (sku)
), items AS (
    SELECT transaction_id, hier1_type, count(*) OVER (PARTITION BY hier1_type) AS baskets
    FROM lines
    WHERE earlier AND sku_wholesale = 0 AND sku_free = 0 AND hier1_type IS NOT NULL
    GROUP BY transaction_id, hier1_type
), rules AS (
    SELECT a.hier1_type AS ind_item, b.hier1_type AS dep_item, count(*) / a.baskets AS confidence
    FROM items a JOIN items b USING (transaction_id)
    WHERE a.hier1_type <> b.hier1_type
    GROUP BY ind_item, dep_item, a.baskets
    HAVING count(*) > 5 AND confidence > 0.5
), judged AS (
    SELECT ind_item, dep_item, confidence, email,
        count(*) FILTER (earlier) > 0 AND count(*) FILTER (earlier AND hier1_type = dep_item) = 0 AS eligible,
        count(*) FILTER (earlier AND hier1_type = ind_item) > 0 AS targeted,
        count(*) FILTER (NOT earlier AND hier1_type = dep_item) > 0 AS hit
    FROM rules, lines
    GROUP BY ind_item, dep_item, confidence, email
)
SELECT ind_item, dep_item, confidence,
    count(*) FILTER (eligible AND targeted) AS targets,
    count(*) FILTER (eligible AND targeted AND hit) AS target_hits,
    avg(hit::INT) FILTER (eligible AND targeted) AS target_rate,
    count(*) FILTER (eligible AND NOT targeted) AS "others",
    count(*) FILTER (eligible AND NOT targeted AND hit) AS other_hits,
    avg(hit::INT) FILTER (eligible AND NOT targeted) AS other_rate
FROM judged GROUP BY ALL
