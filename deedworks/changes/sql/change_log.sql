-- The updates that the change jobs work on. Substitute this to run them on a part of the log.
SELECT * FROM status_updates
