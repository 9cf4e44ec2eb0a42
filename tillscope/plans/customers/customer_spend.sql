WITH subtotals AS (
    SELECT email, arg_min(subtotal, row_seq) AS subtotal
    FROM qualifying_orders WHERE email IS NOT NULL GROUP BY email, transaction_id
)
SELECT email, coalesce(sum(subtotal), 0) AS total_spend FROM subtotals GROUP BY email
