WITH periods AS (
    SELECT event_name, sku, 'pre' AS period, start_date - 7 AS lo, start_date - 1 AS hi FROM promo_product_pairs
    UNION ALL SELECT event_name, sku, 'during', start_date, end_date FROM promo_product_pairs
    UNION ALL SELECT event_name, sku, 'post', end_date + 1, end_date + 7 FROM promo_product_pairs
), measured AS (
    SELECT event_name, p.sku, period,
        coalesce(sum(sku_qty), 0) / (hi - lo + 1) AS qty, coalesce(sum(sku_revenue), 0) / (hi - lo + 1) AS rev,
        coalesce(trunc(round(quantile_cont(nominal_perc_discount, 0.9) FILTER (sku_free = 0), 1)), 0)::BIGINT
            AS nominal,
        coalesce(trunc(round(quantile_cont(actual_perc_discount, 0.9) FILTER (sku_free = 0), 1)), 0)::BIGINT
            AS actual
    FROM periods p LEFT JOIN transaction_master t ON t.sku = p.sku AND created_timestamp::DATE BETWEEN lo AND hi
    GROUP BY event_name, p.sku, period, lo, hi
)
SELECT event_name, sku,
    d.nominal AS during_nominal_discount, d.actual AS during_actual_discount,
    b.nominal AS pre_nominal_discount, b.actual AS pre_actual_discount,
    a.nominal AS post_nominal_discount, a.actual AS post_actual_discount,
    b.qty AS preperiod_daily_qty, d.qty AS during_daily_qty, a.qty AS postperiod_daily_qty,
    CASE WHEN b.qty + a.qty <= 0 THEN 0 ELSE 2 * d.qty / (b.qty + a.qty) - 1 END AS qty_naive_lift_perc,
    b.rev AS preperiod_daily_rev, d.rev AS during_daily_rev, a.rev AS postperiod_daily_rev,
    CASE WHEN b.qty + a.qty <= 0 THEN 0
        WHEN abs(b.rev + a.rev) > 1e-9 THEN 2 * d.rev / (b.rev + a.rev) - 1 END AS rev_naive_lift_perc
FROM measured b JOIN measured d USING (event_name, sku) JOIN measured a USING (event_name, sku)
WHERE b.period = 'pre' AND d.period = 'during' AND a.period = 'post'
