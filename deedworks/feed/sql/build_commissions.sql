SELECT DISTINCT ON (transaction_code) * EXCLUDE (row_seq) FROM ${stated_commissions} ORDER BY row_seq
