WITH periods AS (
    SELECT event_name, 'PRE' AS period, start_date - 8 AS lo, start_date - 1 AS hi FROM first_promo_definition
    UNION ALL SELECT event_name, 'DURING', start_date, end_date FROM first_promo_definition
    UNION ALL SELECT event_name, 'POST', end_date + 1, end_date + 8 FROM first_promo_definition
), days AS (
    SELECT created_timestamp::DATE AS sale_date, coalesce(sum(sku_qty), 0)::BIGINT AS sku_qty,
        coalesce(sum(sku_revenue), 0) AS sku_revenue
    FROM transaction_master GROUP BY ALL
), running AS (
    SELECT DISTINCT event_name AS name, event_date FROM promo_cells
), depth AS (
    SELECT coalesce(trunc(round(quantile_cont(nominal_perc_discount, 0.9), 1)), 0)::BIGINT AS nominal_discount,
        coalesce(trunc(round(quantile_cont(actual_perc_discount, 0.9), 1)), 0)::BIGINT AS actual_discount
    FROM transaction_master WHERE sku_free = 0
)
SELECT event_name, period, days.*,
    (SELECT coalesce(list(DISTINCT name ORDER BY name), []) FROM running WHERE event_date BETWEEN lo AND hi) AS events,
    depth.*
FROM periods JOIN days ON sale_date BETWEEN lo AND hi, depth
