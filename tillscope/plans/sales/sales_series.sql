WITH spine AS (
    SELECT unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY))::DATE AS sale_date
    FROM sales_and_events
)
SELECT sale_date, coalesce(sum(sku_revenue), 0) AS revenue,
    coalesce(len(list_distinct(flatten(list(events)))), 0) AS numevents
FROM spine LEFT JOIN sales_and_events USING (sale_date)
GROUP BY sale_date
