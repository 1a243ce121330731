SELECT table_name, business_key, column_name, IF(stored_value IS NULL, 'missing', 'conflict') AS finding,
    stored_value, feed_value, row_seq
FROM ${first_and_last_words feed_rows=loaded_feed}
WHERE stored_value IS DISTINCT FROM feed_value
