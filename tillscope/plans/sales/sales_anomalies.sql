WITH days AS (
    SELECT sale_date, count(DISTINCT transaction_id) AS orders,
        count(DISTINCT transaction_id) FILTER (l.numevents > 0) AS promoted_orders
    FROM sales_series LEFT JOIN sales_and_events l USING (sale_date)
    GROUP BY sale_date
), compared AS (
    SELECT d.sale_date, d.orders, d.promoted_orders, median(n.orders::DOUBLE) AS usual_orders,
        greatest(median(n.orders::DOUBLE), 1) AS mean
    FROM days d JOIN days n ON abs(n.sale_date - d.sale_date) IN (0, 7, 14, 21, 28)
    GROUP BY ALL
), scored AS (
    SELECT *, list_transform([orders, orders - promoted_orders], lambda k: sign(k - mean)
        * sqrt(2 * abs(k * ln(greatest(k, 1) / mean) - (k + 100) * ln((k + 100) / (mean + 100))))) AS z
    FROM compared
)
SELECT * EXCLUDE (mean, z), z[1] AS deviation,
    CASE WHEN z[1] < -3 THEN 'low' WHEN z[1] <= 4 THEN 'usual' WHEN z[2] <= 4 THEN 'promoted' ELSE 'high' END AS verdict
FROM scored
