SELECT * EXCLUDE (given)
FROM ${offered_clients}
QUALIFY given IS NULL OR row_number() OVER (PARTITION BY email ORDER BY row_seq, side) = 1
