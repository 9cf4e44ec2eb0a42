WITH purchases AS (
    SELECT DISTINCT email, hier1_type, created_timestamp::DATE AS day
    FROM retail_lines JOIN product_catalog USING (sku)
    WHERE created_timestamp IS NOT NULL AND hier1_type IS NOT NULL
), gaps AS (
    SELECT *, day - lag(day) OVER (PARTITION BY email, hier1_type ORDER BY day) AS gap FROM purchases
)
SELECT hier1_type, count(DISTINCT email) AS repeat_customers, count(*) AS gap_count, avg(gap) AS mean_days,
    quantile_cont(gap, 0.5) AS median_days, quantile_cont(gap, 0.9) AS p90_days
FROM gaps WHERE gap IS NOT NULL GROUP BY hier1_type
