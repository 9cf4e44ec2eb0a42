SELECT cluster_id, cluster_size,
    first(c.email ORDER BY created_timestamp DESC NULLS LAST, c.email DESC) AS contact_email,
    count(DISTINCT transaction_id) AS orders, min(created_timestamp) AS first_purchase,
    max(created_timestamp) AS last_purchase, coalesce(sum(sku_revenue), 0) AS revenue
FROM transaction_master t JOIN customer_identity_clusters c ON c.email = trim(lower(t.email), ' ' || chr(9))
GROUP BY cluster_id, cluster_size
