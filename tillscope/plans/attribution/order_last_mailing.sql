WITH placed AS (
    SELECT transaction_id, email, min(created_timestamp)::DATE AS order_date, coalesce(sum(sku_revenue), 0) AS revenue
    FROM transaction_master GROUP BY ALL
), sent AS (
    SELECT email, event_name, start_date AS mailed_on, row_seq
    FROM promo_plan_load JOIN audience_unpivot USING (event_name) WHERE status = 'ok'
)
SELECT o.*, event_name, mailed_on, (order_date - mailed_on)::INT AS days_since
FROM placed o LEFT JOIN sent m ON m.email = o.email AND mailed_on <= order_date
QUALIFY row_number() OVER (PARTITION BY transaction_id, o.email ORDER BY mailed_on DESC, row_seq) = 1
