SELECT t.row_seq.origin AS origin, t.row_seq.position AS row_seq, t.* EXCLUDE (row_seq)
FROM transaction_master__of__merged_orders t
