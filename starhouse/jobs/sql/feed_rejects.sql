SELECT * EXCLUDE (fields) FROM judged_feed_lines WHERE reason IS NOT NULL
