-- The feed rows that pass validation.
SELECT * FROM ${feed_rows} WHERE row_seq IN (SELECT row_seq FROM ${validate_feed_rows} WHERE reject_reason IS NULL)
