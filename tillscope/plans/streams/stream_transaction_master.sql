SELECT * FROM transaction_master
