WITH sales AS (
    SELECT sku, created_timestamp::DATE AS day, sku_qty, sku_revenue FROM transaction_master
), rates AS (
    SELECT event_name, p.sku,
        coalesce(sum(sku_qty) FILTER (day < start_date), 0) / 7 AS pre_qty,
        coalesce(sum(sku_qty) FILTER (day BETWEEN start_date AND end_date), 0) / (end_date - start_date + 1) AS qty,
        coalesce(sum(sku_qty) FILTER (day > end_date), 0) / 7 AS post_qty,
        coalesce(sum(sku_revenue) FILTER (day < start_date), 0) / 7 AS pre_rev,
        coalesce(sum(sku_revenue) FILTER (day BETWEEN start_date AND end_date), 0) / (end_date - start_date + 1) AS rev,
        coalesce(sum(sku_revenue) FILTER (day > end_date), 0) / 7 AS post_rev
    FROM promo_product_pairs p LEFT JOIN sales s ON s.sku = p.sku AND day BETWEEN start_date - 8 AND end_date + 8
    GROUP BY event_name, p.sku, start_date, end_date
), running AS (
    SELECT p.event_name, sku,
        list(DISTINCT c.event_name ORDER BY c.event_name) FILTER (event_date < start_date) AS pre_events,
        list(DISTINCT c.event_name ORDER BY c.event_name) FILTER (event_date BETWEEN start_date AND end_date) AS events,
        list(DISTINCT c.event_name ORDER BY c.event_name) FILTER (event_date > end_date) AS post_events
    FROM promo_product_pairs p JOIN promo_cells c USING (sku)
    WHERE event_date BETWEEN start_date - 8 AND end_date + 8
    GROUP BY p.event_name, sku
)
SELECT event_name, start_date, end_date, event_length,
    coalesce(nominal_discount, 0) AS during_nominal_discount, coalesce(actual_discount, 0) AS during_actual_discount,
    coalesce(nominal_discount, 0) AS pre_nominal_discount, coalesce(actual_discount, 0) AS pre_actual_discount,
    coalesce(nominal_discount, 0) AS post_nominal_discount, coalesce(actual_discount, 0) AS post_actual_discount,
    numaudience, content, code, sku,
    pre_qty AS preperiod_daily_qty, qty AS during_daily_qty, post_qty AS postperiod_daily_qty,
    CASE WHEN pre_qty + post_qty <= 0 THEN 0 ELSE 2 * qty / (pre_qty + post_qty) - 1 END AS qty_naive_lift_perc,
    pre_rev AS preperiod_daily_rev, rev AS during_daily_rev, post_rev AS postperiod_daily_rev,
    CASE WHEN pre_qty + post_qty <= 0 THEN 0
        WHEN abs(pre_rev + post_rev) > 1e-9 THEN 2 * rev / (pre_rev + post_rev) - 1 END AS rev_naive_lift_perc,
    coalesce(pre_events, []) AS pre_events, events AS during_events, coalesce(post_events, []) AS post_events
FROM rates
JOIN running USING (event_name, sku)
JOIN first_promo_definition USING (event_name)
LEFT JOIN sku_discount_depth USING (sku)
