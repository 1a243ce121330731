SELECT *, rows_before + rows_inserted AS rows_after
FROM ${merge_counts feed_rows=merged_feed} AS counts (table_name, rows_before, rows_inserted, rows_updated)
