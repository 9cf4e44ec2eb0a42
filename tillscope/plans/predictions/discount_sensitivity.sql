WITH days AS (
    SELECT sku, created_timestamp::DATE AS day, sum(sku_qty) AS y, avg(nominal_perc_discount) AS x,
        (isodow(day) >= 6)::INT AS w
    FROM retail_lines
    WHERE sku IS NOT NULL AND created_timestamp IS NOT NULL AND nominal_perc_discount IS NOT NULL AND sku_qty > 0
    GROUP BY sku, day
), moments AS (
    SELECT sku, count(*) AS day_count, avg(y) AS mean_y, avg(x) AS mean_x, avg(w) AS mean_w,
        var_pop(x) AS xx, var_pop(w) AS ww, covar_pop(x, w) AS xw, covar_pop(x, y) AS xy, covar_pop(w, y) AS wy
    FROM days GROUP BY sku HAVING count(*) >= 30
), slopes AS (
    SELECT *, CASE WHEN xx * ww - xw * xw > 1e-12 THEN xx * ww - xw * xw END AS determinant,
        (ww * xy - xw * wy) / determinant AS discount_effect, (xx * wy - xw * xy) / determinant AS weekend_effect
    FROM moments
)
SELECT sku, day_count, mean_y - discount_effect * mean_x - weekend_effect * mean_w AS intercept,
    discount_effect, weekend_effect
FROM slopes
