-- The six answers over the feed, as one table.
-- Uses: stream_north_heading, stream_trains_latest_stop, stream_top_delayed
-- Uses: stream_recent_delayed, stream_avg_recent_delay, stream_avg_report_gap
SELECT mode, id, lastupdate, bearing, laststopid, delay, average
FROM (
    SELECT 'north' AS mode, * FROM stream_north_heading
    UNION ALL BY NAME
    SELECT 'trains' AS mode, * FROM stream_trains_latest_stop
    UNION ALL BY NAME
    SELECT 'mostdelayed' AS mode, * FROM stream_top_delayed
    UNION ALL BY NAME
    SELECT 'delayed3min' AS mode, * FROM stream_recent_delayed
    UNION ALL BY NAME
    SELECT 'avgdelay' AS mode, average_delay AS average FROM stream_avg_recent_delay
    UNION ALL BY NAME
    SELECT 'avganntime' AS mode, average_gap_ms AS average FROM stream_avg_report_gap
)
