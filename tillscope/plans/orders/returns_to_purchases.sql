-- Up to any line, the units that went unmatched are the most by which returns have ever been ahead of purchases.
WITH moves AS (
    SELECT *, sum(greatest(sku_qty, 0)) OVER so_far AS bought, sum(greatest(-sku_qty, 0)) OVER so_far AS returned
    FROM transaction_master WHERE sku IS NOT NULL AND created_timestamp IS NOT NULL AND sku_qty <> 0
    WINDOW so_far AS (PARTITION BY email, sku ORDER BY created_timestamp, row_seq)
), served AS (
    SELECT *, returned - greatest(max(returned - bought) OVER so_far, 0) AS taken FROM moves
    WINDOW so_far AS (PARTITION BY email, sku ORDER BY created_timestamp, row_seq)
), given_back AS (
    SELECT *, lag(taken, 1, 0) OVER (PARTITION BY email, sku ORDER BY created_timestamp, row_seq) AS taken_before
    FROM served QUALIFY sku_qty < 0
)
SELECT r.row_seq AS return_row_seq, p.row_seq AS purchase_row_seq, email, sku,
    (least(r.taken, p.bought) - greatest(r.taken_before, p.bought - p.sku_qty))::BIGINT AS units,
    (r.created_timestamp::DATE - p.created_timestamp::DATE)::INT AS days_kept,
    units * p.sku_revenue / p.sku_qty AS purchase_revenue
FROM given_back r JOIN moves p USING (email, sku) WHERE p.sku_qty > 0 AND units > 0
UNION ALL
SELECT row_seq, NULL, email, sku, (-sku_qty - (taken - taken_before))::BIGINT AS units, NULL, NULL
FROM given_back WHERE units > 0
