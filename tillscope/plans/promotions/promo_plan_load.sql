WITH counted AS (
    SELECT row_seq, event_name, start_date, end_date, numaudience,
        (SELECT count(*) FROM audience_unpivot a WHERE a.event_name = p.event_name) AS recipient_count,
        (SELECT count(*) FROM promo_product_scope s WHERE s.event_name = p.event_name) AS sku_count
    FROM dated_promos p
)
SELECT *,
    CASE WHEN event_name IS NULL THEN 'no_name' WHEN start_date IS NULL THEN 'bad_start'
        WHEN end_date < start_date THEN 'reversed' WHEN sku_count = 0 THEN 'no_products' ELSE 'ok' END AS status
FROM counted
