SELECT * FROM order_export WHERE transaction_id IN (SELECT transaction_id FROM retail_lines)
