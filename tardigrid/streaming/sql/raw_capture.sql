-- Every line of the feed, unchanged.
SELECT value FROM feed_lines
