SELECT sku, event_date AS sale_date, list(event_name ORDER BY event_name) AS events FROM promo_cells GROUP BY ALL
