WITH spine AS (
    SELECT unnest(generate_series(min(event_date), max(event_date), INTERVAL 1 DAY))::DATE AS event_date
    FROM promo_cells
), cells AS (
    SELECT *, count(*) OVER (PARTITION BY sku, event_date) AS stacked FROM promo_cells
)
SELECT event_date, coalesce(list(DISTINCT event_name ORDER BY event_name) FILTER (stacked > 0), []) AS events,
    count(DISTINCT event_name)::INT AS numevents, count(DISTINCT sku) AS sku_count,
    count(DISTINCT sku) FILTER (stacked > 1) AS stacked_sku_count
FROM spine LEFT JOIN cells USING (event_date)
GROUP BY event_date
