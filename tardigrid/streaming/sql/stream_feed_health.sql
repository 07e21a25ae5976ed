-- Per minute of arrival, the lines, and those that are unreadable, active, timeless or untimely.
-- Uses: received
SELECT received_ms // 60000 * 60000 AS window_start, count(*) AS line_count,
    count(*) FILTER (NOT readable) AS unreadable_count,
    count(*) FILTER (isinactive = 'false') AS active_count,
    count(*) FILTER (readable AND lastupdate IS NULL) AS timeless_count,
    count(*) FILTER (abs(received_ms - lastupdate) > 180000) AS untimely_count
FROM received
GROUP BY window_start
