WITH bought AS (
    SELECT p.event_name, t.email, sku_revenue, s.sku IS NOT NULL AS promoted,
        lower(discount_code) = lower(code) AS coded
    FROM first_promo_definition p
    JOIN audience_unpivot a USING (event_name)
    JOIN transaction_master t ON t.email = a.email AND created_timestamp::DATE BETWEEN start_date AND end_date
    LEFT JOIN promo_product_scope s ON s.event_name = p.event_name AND s.sku = t.sku
), promos AS (
    SELECT *, (SELECT count(*) FROM audience_unpivot a WHERE a.event_name = p.event_name) AS recipients
    FROM first_promo_definition p
)
SELECT event_name, numaudience, recipients, count(DISTINCT email) AS buyers,
    count(DISTINCT email) FILTER (promoted) AS converters,
    count(DISTINCT email) FILTER (promoted AND coded) AS code_users,
    coalesce(sum(sku_revenue) FILTER (promoted), 0) AS converted_revenue,
    converters / nullif(recipients, 0) AS conversion_rate
FROM promos LEFT JOIN bought USING (event_name)
GROUP BY event_name, numaudience, recipients
