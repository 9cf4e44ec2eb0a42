SELECT 'export' AS origin, row_seq, NULL::TIMESTAMP AS exported_at, * EXCLUDE (row_seq)
FROM order_export e
WHERE NOT EXISTS (SELECT 1 FROM order_reexports r WHERE r.transaction_id = e.transaction_id)
UNION ALL
SELECT DISTINCT 'reexport', *
FROM order_reexports
WHERE transaction_id IS NOT NULL
QUALIFY exported_at = max(exported_at) OVER (PARTITION BY transaction_id)
