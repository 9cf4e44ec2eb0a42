WITH purchases AS (
    SELECT email, transaction_id, min(created_timestamp) AS placed, list(DISTINCT hier1_type) AS items
    FROM retail_lines JOIN product_catalog USING (sku)
    WHERE created_timestamp IS NOT NULL AND hier1_type IS NOT NULL
    GROUP BY ALL
), steps AS (
    SELECT items, lead(items) OVER (PARTITION BY email ORDER BY placed, transaction_id) AS next_items FROM purchases
), departures AS (
    SELECT *, count(*) OVER (PARTITION BY from_item) AS from_count
    FROM (SELECT unnest(items) AS from_item, next_items FROM steps WHERE next_items IS NOT NULL)
)
SELECT from_item, to_item, count(*) AS step_count, from_count, count(*) / from_count AS probability
FROM (SELECT *, unnest(next_items) AS to_item FROM departures)
GROUP BY from_item, to_item, from_count
