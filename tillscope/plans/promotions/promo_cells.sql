-- The distinct days and SKUs of each promotion name.
SELECT DISTINCT event_name, sku, event_date FROM offer_days
