SELECT row_seq, transaction_id, email,
    CASE WHEN transaction_id IS NULL THEN 'no_order_id'
        WHEN sku_baseprice IS NULL THEN 'no_price'
        WHEN sku_baseprice < 0 THEN 'negative_price'
        WHEN email IS NULL OR email = 'NotRecorded' THEN 'no_email'
        WHEN EXISTS (
            SELECT 1 FROM staff_rules
            WHERE rule_kind = 'email_contains' AND contains(regexp_replace(e.email, '^\s+|\s+$', '', 'g'), match_text)
                OR rule_kind = 'email_equals' AND regexp_replace(e.email, '^\s+|\s+$', '', 'g') = match_text
        ) THEN 'staff_email'
        ELSE 'staff_street'
    END AS reason
FROM order_export e
WHERE row_seq NOT IN (SELECT row_seq FROM transaction_master)
