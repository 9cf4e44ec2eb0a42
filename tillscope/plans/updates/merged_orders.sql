-- The merged order table in the shape of the export, with origin and position together as its row_seq.
SELECT {'origin': origin, 'position': row_seq} AS row_seq, * EXCLUDE (origin, row_seq, exported_at)
FROM order_export_upsert
