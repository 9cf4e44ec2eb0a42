WITH distinct_rows AS (
    SELECT transaction_id, count(*) AS n FROM (SELECT DISTINCT * EXCLUDE (row_seq) FROM order_export) GROUP BY ALL
), tops AS (
    SELECT transaction_id, subtotal::DECIMAL(38, 2) + coalesce(trans_discount_amount, 0) AS stated
    FROM order_export
    WHERE subtotal IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY row_seq) = 1
), totals AS (
    SELECT transaction_id, count(*) AS row_count, count(subtotal) AS top_rows,
        coalesce(sum(sku_qty * sku_baseprice), 0) AS line_total
    FROM order_export GROUP BY ALL
)
SELECT transaction_id, row_count, top_rows, row_count - n AS repeated_rows, line_total,
    stated - line_total AS difference,
    CASE WHEN top_rows = 0 THEN 'no_top_row' WHEN top_rows > 1 THEN 'several_top_rows'
        WHEN stated <> line_total THEN 'mismatch' ELSE 'ok' END AS status
FROM totals JOIN distinct_rows USING (transaction_id) LEFT JOIN tops USING (transaction_id)
