WITH days AS (
    SELECT sku, created_timestamp::DATE AS day, sku_baseprice AS list_price
    FROM retail_lines
    WHERE sku <> '' AND created_timestamp IS NOT NULL
    GROUP BY sku, day, sku_baseprice
    QUALIFY row_number() OVER (PARTITION BY sku, day ORDER BY count(*) DESC, sku_baseprice DESC) = 1
), confirmed AS (
    SELECT * FROM days
    WINDOW in_time AS (PARTITION BY sku ORDER BY day)
    QUALIFY list_price = lag(list_price) OVER in_time OR list_price = lead(list_price) OVER in_time
        OR lead(day) OVER in_time IS NULL
), stretches AS (
    SELECT *, row_number() OVER (PARTITION BY sku ORDER BY day)
        - row_number() OVER (PARTITION BY sku, list_price ORDER BY day) AS stretch
    FROM confirmed
)
SELECT sku, row_number() OVER in_time AS version_no, list_price, lag(list_price) OVER in_time AS previous_price,
    min(day) AS first_day, max(day) AS last_day, count(day) AS selling_days, count(day) > 1 AS confirmed
FROM (SELECT DISTINCT sku FROM transaction_master WHERE sku <> '') LEFT JOIN stretches USING (sku)
GROUP BY sku, list_price, stretch
WINDOW in_time AS (PARTITION BY sku ORDER BY min(day))
