SELECT d.* EXCLUDE (numaudience, sku), email, sku FROM offer_days d LEFT JOIN audience_unpivot USING (event_name)
