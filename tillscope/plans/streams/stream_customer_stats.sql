SELECT * FROM customer_sales_stats
