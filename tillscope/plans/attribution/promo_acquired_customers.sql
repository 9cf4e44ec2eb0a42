WITH lines AS (
    SELECT *, sale_date - min(sale_date) OVER (PARTITION BY email) AS age
    FROM sales_and_events WHERE sku_wholesale = 0 AND sku_free = 0 AND sale_date IS NOT NULL
), acquirers AS (
    SELECT DISTINCT email, unnest(events) AS event_name FROM lines WHERE age = 0
)
SELECT event_name, count(DISTINCT email) AS new_customers,
    count(DISTINCT email) FILTER (age BETWEEN 1 AND 90) AS returned_customers,
    returned_customers / new_customers AS return_rate,
    coalesce(sum(sku_revenue) FILTER (age BETWEEN 1 AND 90), 0) AS later_revenue
FROM lines LEFT JOIN acquirers USING (email)
GROUP BY event_name
