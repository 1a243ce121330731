-- The rows that the builders work on. Substitute this to run them on a part of the feed.
SELECT * FROM deal_feed
