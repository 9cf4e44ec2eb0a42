SELECT a.*,
    CASE WHEN b.email IS NULL THEN 'inserted'
        WHEN a.tot_trans_count = b.tot_trans_count AND a.last_trans_date IS NOT DISTINCT FROM b.last_trans_date
        THEN 'unchanged' ELSE 'updated' END AS change_kind
FROM customer_sales_stats__of__merged_orders a LEFT JOIN customer_sales_stats b ON a.email = b.email
