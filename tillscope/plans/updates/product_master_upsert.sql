SELECT a.*,
    CASE WHEN b.sku IS NULL THEN 'inserted'
        WHEN b.common_text_desc IS NULL AND a.common_text_desc IS NOT NULL THEN 'updated'
        ELSE 'unchanged' END AS change_kind
FROM product_master__of__all_deliveries a LEFT JOIN product_master b ON a.sku = b.sku
