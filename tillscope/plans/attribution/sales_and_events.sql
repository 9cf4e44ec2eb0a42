SELECT t.*, created_timestamp::DATE AS sale_date, coalesce(events, []) AS events,
    coalesce(len(events), 0)::INT AS numevents
FROM transaction_master t LEFT JOIN active_promos a ON a.sku = t.sku AND a.sale_date = created_timestamp::DATE
