-- The feed rows that load into the stored tables.
SELECT * FROM ${valid_feed}
WHERE listing_office_name IN (SELECT office_name FROM ${merge_offices feed_rows=valid_feed} WHERE action <> 'refused')
