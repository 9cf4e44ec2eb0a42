SELECT row_seq, c.event_name, transaction_id, e.email, e.sku, event_date AS sale_date, sku_qty
FROM order_export e
JOIN promo_cells c ON c.sku = e.sku AND event_date = created_timestamp::DATE
JOIN audience_unpivot a ON a.event_name = c.event_name AND a.email = e.email
WHERE transaction_id IS NOT NULL AND sku_baseprice >= 0
