SELECT event_name, sku, start_date, end_date FROM first_promo_definition JOIN promo_product_scope USING (event_name)
