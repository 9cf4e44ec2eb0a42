SELECT email, count(DISTINCT transaction_id) AS tot_trans_count, max(created_timestamp) AS last_trans_date
FROM transaction_master JOIN product_catalog USING (sku)
GROUP BY email
