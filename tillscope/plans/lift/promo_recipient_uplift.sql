WITH mailed AS (
    SELECT * FROM first_promo_definition WHERE event_name IN (SELECT event_name FROM audience_unpivot)
), population AS (
    SELECT m.event_name, c.email, a.email IS NOT NULL AS treated
    FROM mailed m
    JOIN (SELECT email, min(created_timestamp)::DATE AS since FROM transaction_master GROUP BY email) c
        ON since < start_date - 28
    LEFT JOIN audience_unpivot a ON a.event_name = m.event_name AND a.email = c.email
), units AS (
    SELECT event_name, email,
        sum(sku_qty) FILTER (created_timestamp::DATE BETWEEN start_date - 28 AND start_date - 1) AS pre,
        sum(sku_qty) FILTER (created_timestamp::DATE BETWEEN start_date AND end_date) AS during
    FROM promo_product_pairs JOIN retail_lines USING (sku)
    GROUP BY event_name, email
)
SELECT event_name, count(*) FILTER (treated) AS treated_size, count(*) FILTER (NOT treated) AS control_size,
    avg(coalesce(pre, 0)) FILTER (treated) / 28 AS treated_pre,
    avg(coalesce(during, 0)) FILTER (treated) / event_length AS treated_during,
    avg(coalesce(pre, 0)) FILTER (NOT treated) / 28 AS control_pre,
    avg(coalesce(during, 0)) FILTER (NOT treated) / event_length AS control_during,
    (treated_during - treated_pre) - (control_during - control_pre) AS uplift
FROM mailed LEFT JOIN population USING (event_name) LEFT JOIN units USING (event_name, email)
GROUP BY event_name, event_length
