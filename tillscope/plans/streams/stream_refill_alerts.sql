WITH purchases AS (
    SELECT DISTINCT email, hier1_type, created_timestamp::DATE AS purchase_date
    FROM retail_lines JOIN product_catalog USING (sku)
    WHERE sku_qty > 0 AND hier1_type IS NOT NULL AND created_timestamp IS NOT NULL
)
SELECT *, purchase_date + 90 AS due_date,
    lead(purchase_date) OVER (PARTITION BY email, hier1_type ORDER BY purchase_date) AS refilled_on
FROM purchases
QUALIFY due_date < max(purchase_date) OVER () AND (refilled_on IS NULL OR refilled_on > due_date)
