SELECT * FROM transaction_master WHERE sku_wholesale = 0 AND sku_free = 0
