WITH lines AS (
    SELECT * FROM transaction_master JOIN product_catalog USING (sku) WHERE product_line IS NOT NULL
), cells AS (
    SELECT * FROM (SELECT DISTINCT email FROM lines), (SELECT DISTINCT product_line FROM lines)
)
SELECT email, product_line, count(DISTINCT transaction_id) AS order_count
FROM cells LEFT JOIN lines USING (email, product_line)
GROUP BY ALL
