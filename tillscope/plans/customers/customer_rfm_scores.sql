WITH buyers AS (
    SELECT email, max(created_timestamp)::DATE AS last_day, count(DISTINCT transaction_id) AS frequency,
        coalesce(sum(sku_qty * sku_baseprice), 0) AS monetary
    FROM retail_lines WHERE created_timestamp IS NOT NULL GROUP BY email
)
SELECT email, (max(last_day) OVER () - last_day)::INT AS recency_days, frequency, monetary,
    (1 + 5 * (rank() OVER (ORDER BY last_day) - 1) // count(*) OVER ())::INT AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INT AS m_score
FROM buyers
