-- Each update once, laid out like the feed.
SELECT DISTINCT update_id AS src_row, * EXCLUDE update_id FROM feed_updates
