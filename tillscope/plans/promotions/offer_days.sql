-- Each usable sheet row once per day and covered SKU.
WITH days AS (
    SELECT *, unnest(generate_series(0, end_date - start_date))::INT AS day_index FROM dated_promos
)
SELECT days.*, start_date + day_index AS event_date, sku FROM days JOIN promo_product_scope USING (event_name)
