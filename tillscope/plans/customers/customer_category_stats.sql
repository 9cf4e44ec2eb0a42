SELECT email, count(DISTINCT transaction_id) AS tot_trans_count, max(created_timestamp) AS last_trans_date,
    count(DISTINCT transaction_id) FILTER (hier1_type = 'BALM') AS transcount_balm,
    count(DISTINCT transaction_id) FILTER (hier1_type = 'BODYWASH') AS transcount_bodywash,
    count(DISTINCT transaction_id) FILTER (hier1_type = 'BUNDLE') AS transcount_bundle,
    count(DISTINCT transaction_id) FILTER (hier1_type = 'CLEANSER') AS transcount_cleanser,
    count(DISTINCT transaction_id) FILTER (hier1_type = 'LOTION') AS transcount_lotion,
    count(DISTINCT transaction_id) FILTER (hier1_type = 'MOISTURIZER') AS transcount_moisturizer,
    count(DISTINCT transaction_id) FILTER (hier1_type = 'OTHER') AS transcount_other,
    count(DISTINCT transaction_id) FILTER (hier1_type = 'SCRUB') AS transcount_scrub,
    count(DISTINCT transaction_id) FILTER (hier1_type = 'SUNSCREEN') AS transcount_sunscreen
FROM transaction_master JOIN product_catalog USING (sku)
GROUP BY email
HAVING count(hier1_type) > 0
