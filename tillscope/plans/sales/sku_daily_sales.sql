WITH lines AS (
    SELECT *, created_timestamp::DATE AS sale_date FROM transaction_master WHERE sku IS NOT NULL
), spine AS (
    SELECT sku, unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY))::DATE AS sale_date
    FROM lines GROUP BY sku
), days AS (
    SELECT sku, sale_date, count(DISTINCT transaction_id) AS orders, coalesce(sum(sku_qty), 0)::BIGINT AS units,
        coalesce(sum(sku_revenue), 0) AS revenue
    FROM spine LEFT JOIN lines USING (sku, sale_date) GROUP BY ALL
)
SELECT *, (sum(units) OVER (PARTITION BY sku ORDER BY sale_date ROWS 6 PRECEDING))::BIGINT AS units_7d FROM days
