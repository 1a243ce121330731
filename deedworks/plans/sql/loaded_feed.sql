-- The feed rows that load into an empty store.
SELECT * FROM ${valid_feed}
WHERE listing_office_name IN (SELECT office_name FROM ${build_offices feed_rows=valid_feed} WHERE NOT refused)
