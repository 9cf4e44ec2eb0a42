WITH nearby AS (
    SELECT event_name, sku, unnest([start_date - step::INT, end_date + step::INT]) AS day
    FROM promo_product_pairs, generate_series(1, 28) AS steps(step)
), clean AS (
    SELECT event_name, n.sku, count(*)::INT AS clean_days, coalesce(sum(sku_qty), 0) / count(*) AS baseline_daily_qty
    FROM nearby n LEFT JOIN daily_sales s ON s.sku = n.sku AND s.sale_date = n.day
    WHERE day BETWEEN (SELECT min(sale_date) FROM daily_sales) AND (SELECT max(sale_date) FROM daily_sales)
        AND NOT EXISTS (SELECT 1 FROM promo_cells c WHERE c.sku = n.sku AND c.event_date = n.day)
    GROUP BY ALL
)
SELECT event_name, sku, coalesce(clean_days, 0) AS clean_days, baseline_daily_qty, during_daily_qty,
    CASE WHEN baseline_daily_qty > 0 THEN during_daily_qty / baseline_daily_qty - 1 END AS qty_lift
FROM promo_master LEFT JOIN clean USING (event_name, sku)
