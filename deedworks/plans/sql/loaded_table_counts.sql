-- The size of each table after loading the feed into an empty store.
SELECT * FROM ${built_table_counts feed_rows=loaded_feed} AS built (table_name, row_count)
UNION ALL
SELECT 'quarantine', (SELECT count(*) FROM ${feed_rows}) - (SELECT count(*) FROM ${loaded_feed})
