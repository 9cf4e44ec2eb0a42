SELECT sku, count(*) FILTER (sku_free = 0) AS line_count,
    coalesce(trunc(round(quantile_cont(nominal_perc_discount, 0.9) FILTER (sku_free = 0), 1)), 0)::BIGINT
        AS nominal_discount,
    coalesce(trunc(round(quantile_cont(actual_perc_discount, 0.9) FILTER (sku_free = 0), 1)), 0)::BIGINT
        AS actual_discount
FROM transaction_master WHERE sku IS NOT NULL GROUP BY sku
