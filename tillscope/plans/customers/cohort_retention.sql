WITH lines AS (
    SELECT *, date_trunc('month', min(created_timestamp) OVER (PARTITION BY email))::DATE AS cohort_month
    FROM retail_lines WHERE created_timestamp IS NOT NULL
), cohorts AS (
    SELECT cohort_month, count(DISTINCT email) AS cohort_size FROM lines GROUP BY ALL
)
SELECT cohort_month, date_diff('month', cohort_month, created_timestamp)::INT AS month_offset, cohort_size,
    count(DISTINCT email) AS active_customers, active_customers / cohort_size AS retention,
    coalesce(sum(sku_revenue), 0) AS revenue
FROM lines JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, month_offset, cohort_size
