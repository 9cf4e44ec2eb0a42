-- Every export row that can be priced, with its order's header and its part of the order-level amounts.
WITH headers AS (
    SELECT * FROM order_export
    WHERE subtotal > 0
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY row_seq) = 1
), lines AS (
    SELECT *, sku_qty * sku_baseprice::DECIMAL(38, 2) AS line_gross,
        sum(sku_qty * sku_baseprice::DECIMAL(38, 2)) OVER (PARTITION BY transaction_id) AS order_gross
    FROM order_export
    WHERE transaction_id IS NOT NULL AND sku_baseprice >= 0
), joined AS (
    SELECT l.row_seq, l.transaction_id, l.email, l.created_timestamp, l.sku_qty, l.sku_baseprice, l.sku,
        coalesce(contains(lower(l.item_name), 'wholesale'), false)::INT AS sku_wholesale,
        (l.sku_baseprice < 0.01)::INT AS sku_free,
        h.financial_status, h.paid_timestamp, h.fulfillment, h.currency,
        CASE WHEN h.subtotal > 0 THEN coalesce(h.discount_code, 'NONE') END AS discount_code,
        h.source,
        CASE WHEN h.subtotal > 0 THEN coalesce(h.shipping_method, 'UNKNOWN') END AS shipping_method,
        CASE WHEN h.subtotal > 0 THEN coalesce(h.trans_discount_amount, 0) END AS trans_discount_amount,
        h.trans_taxes, h.shipping_street, l.line_gross, l.order_gross,
        l.line_gross::DOUBLE / nullif(l.order_gross, 0)::DOUBLE AS share,
        nullif(l.order_gross * 100, 0)::DOUBLE AS order_cents,
        CASE WHEN h.subtotal > 0 THEN round(coalesce(h.trans_discount_amount, 0)::DOUBLE * 100) END AS discount_cents,
        CASE WHEN h.shipping_method = 'Free Shipping' AND l.line_gross > 0 THEN 10 ELSE 0 END AS fee
    FROM lines l LEFT JOIN headers h USING (transaction_id)
)
SELECT * EXCLUDE (share, order_cents, discount_cents, fee),
    CASE WHEN line_gross = 0 THEN 0 ELSE trans_discount_amount * share END AS sku_discount,
    CASE WHEN line_gross = 0 THEN 0 ELSE trans_taxes * share END AS sku_tax,
    CASE WHEN fee = 0 THEN 0 ELSE fee * share END AS sku_shipping_cost,
    line_gross - sku_discount - sku_shipping_cost AS sku_revenue,
    CASE WHEN line_gross = 0 THEN 0
        WHEN line_gross IS NOT NULL THEN round_even(100 * discount_cents / order_cents, 0)
    END AS nominal_perc_discount,
    CASE WHEN line_gross = 0 THEN 0
        WHEN line_gross IS NOT NULL THEN round_even(100 * (discount_cents + 100 * fee) / order_cents, 0)
    END AS actual_perc_discount
FROM joined
