SELECT row_seq, transaction_id, email, created_timestamp, sku_qty, sku_baseprice, sku, sku_wholesale, sku_free,
    financial_status, paid_timestamp, fulfillment, currency, discount_code, source, shipping_method,
    sku_shipping_cost, sku_revenue, nominal_perc_discount, actual_perc_discount
FROM priced_lines l
WHERE email <> 'NotRecorded' AND NOT EXISTS (
    SELECT 1 FROM staff_rules
    WHERE rule_kind = 'email_contains' AND contains(regexp_replace(l.email, '^\s+|\s+$', '', 'g'), match_text)
        OR rule_kind = 'email_equals' AND regexp_replace(l.email, '^\s+|\s+$', '', 'g') = match_text
        OR rule_kind = 'street_equals' AND l.shipping_street = match_text
)
