-- A part of the log that overlaps in time with the rest.
SELECT * FROM status_updates WHERE update_id % 2 = 0
