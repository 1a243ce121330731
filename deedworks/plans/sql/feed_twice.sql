-- The feed followed by a copy of itself.
SELECT * EXCLUDE (run) REPLACE (row_number() OVER (ORDER BY run, row_seq) AS row_seq)
FROM (SELECT *, unnest([1, 2]) AS run FROM ${feed_rows})
