-- The export followed by every follow-up row, superseded ones included.
SELECT [0, row_seq] AS row_seq, sku, item_name FROM order_export
UNION ALL
SELECT [1, row_seq], sku, item_name FROM order_reexports
