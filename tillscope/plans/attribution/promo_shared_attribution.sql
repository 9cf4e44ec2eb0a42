SELECT event_name, count(*) AS line_count, coalesce(sum(sku_revenue), 0) AS full_revenue,
    coalesce(sum(sku_revenue / numevents), 0) AS shared_revenue, coalesce(sum(sku_qty / numevents), 0) AS shared_units,
    coalesce(sum(sku_revenue) FILTER (numevents = 1), 0) AS exclusive_revenue
FROM (SELECT *, unnest(events) AS event_name FROM sales_and_events)
GROUP BY event_name
