WITH pairs AS (
    SELECT a.event_name AS event_a, b.event_name AS event_b, count(DISTINCT event_date) AS shared_days,
        count(DISTINCT a.sku) AS shared_skus, min(event_date) AS first_day, max(event_date) AS last_day,
        coalesce(sum(sku_qty), 0)::BIGINT AS shared_units
    FROM promo_cells a
    JOIN promo_cells b USING (sku, event_date)
    LEFT JOIN daily_sales s ON s.sku = a.sku AND sale_date = event_date
    WHERE a.event_name < b.event_name
    GROUP BY ALL
)
SELECT *, (
    SELECT count(*) FROM audience_unpivot a JOIN audience_unpivot b USING (email)
    WHERE a.event_name = event_a AND b.event_name = event_b
) AS shared_recipients
FROM pairs
