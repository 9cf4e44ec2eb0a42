WITH provinces AS (
    SELECT transaction_id, billing_province FROM order_export WHERE subtotal > 0
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY row_seq) = 1
), sold AS (
    SELECT *, year(created_timestamp) AS sold_in
    FROM transaction_master LEFT JOIN provinces USING (transaction_id) LEFT JOIN product_catalog USING (sku)
    WHERE sold_in IN (2023, 2024)
)
SELECT list_where(
        ['source', 'billing_province', 'discount_code', 'hier1_type'],
        [grouping(source) = 0, grouping(billing_province) = 0, grouping(discount_code) = 0, grouping(hier1_type) = 0]
    ) AS dimensions,
    source, billing_province, discount_code, hier1_type, count(DISTINCT transaction_id) AS orders,
    coalesce(sum(sku_revenue) FILTER (sold_in = 2023), 0) AS revenue_before,
    coalesce(sum(sku_revenue) FILTER (sold_in = 2024), 0) AS revenue_after,
    revenue_after - revenue_before AS revenue_change
FROM sold GROUP BY CUBE (source, billing_province, discount_code, hier1_type)
HAVING orders > 5 AND 1000 * orders >= (SELECT count(DISTINCT transaction_id) FROM sold)
