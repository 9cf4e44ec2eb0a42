WITH withheld AS (
    SELECT event_name, email FROM mailing_holdouts WHERE trim(email, ' ') <> ''
    EXCEPT SELECT event_name, email FROM audience_unpivot
), members AS (
    SELECT *, true AS is_mailed FROM audience_unpivot UNION ALL SELECT *, false FROM withheld
), outcomes AS (
    SELECT m.event_name, m.email, is_mailed, (count(p.sku) > 0)::INT AS conversion, coalesce(sum(sku_revenue), 0) AS revenue
    FROM members m JOIN first_promo_definition d USING (event_name)
    LEFT JOIN transaction_master t ON t.email = m.email AND created_timestamp::DATE BETWEEN d.start_date AND d.end_date
    LEFT JOIN promo_product_pairs p ON p.event_name = m.event_name AND p.sku = t.sku
    GROUP BY ALL
), arms AS (
    SELECT event_name, is_mailed, count(*) AS size, sum(conversion)::BIGINT AS converters,
        avg(conversion) AS rate, var_samp(conversion) / count(*) AS rate_variance,
        avg(revenue) AS spend, var_samp(revenue) / count(*) AS spend_variance
    FROM outcomes GROUP BY ALL
)
SELECT event_name, m.size AS mailed_size, w.size AS withheld_size,
    m.converters AS mailed_converters, w.converters AS withheld_converters,
    m.rate - w.rate AS conversion_uplift, sqrt(m.rate_variance + w.rate_variance) AS conversion_stderr,
    m.spend - w.spend AS revenue_uplift, sqrt(m.spend_variance + w.spend_variance) AS revenue_stderr,
    (m.spend - w.spend) * m.size AS added_revenue
FROM arms m JOIN arms w USING (event_name)
WHERE m.is_mailed AND NOT w.is_mailed
