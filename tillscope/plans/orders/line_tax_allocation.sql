SELECT row_seq, transaction_id, sku, line_gross, order_gross, sku_discount, sku_tax, sku_shipping_cost
FROM priced_lines
