SELECT o.event_name, code, o.sku, coalesce(sum(sku_qty), 0)::BIGINT AS sku_qty
FROM transaction_master t
JOIN (SELECT DISTINCT event_name, code, sku, event_date FROM event_master_concise) o
    ON o.sku = t.sku AND event_date = created_timestamp::DATE
JOIN audience_unpivot a ON a.event_name = o.event_name AND a.email = t.email
GROUP BY ALL
