WITH addresses AS (
    SELECT * EXCLUDE (shipping_method) FROM qualifying_orders
), profiles AS (
    SELECT email, arg_min(COLUMNS('^(billing|shipping)_'), row_seq) FROM addresses GROUP BY email
)
SELECT * FROM profiles LEFT JOIN customer_category_stats USING (email) JOIN customer_spend USING (email)
