-- The six answers over the capture files, as one table.
-- Uses: north_heading, trains_latest_stop, top_delayed
-- Uses: recent_delayed, avg_recent_delay, avg_report_gap
SELECT mode, id, lastupdate, bearing, laststopid, delay, average
FROM (
    SELECT 'north' AS mode, * FROM north_heading
    UNION ALL BY NAME
    SELECT 'trains' AS mode, * FROM trains_latest_stop
    UNION ALL BY NAME
    SELECT 'mostdelayed' AS mode, * FROM top_delayed
    UNION ALL BY NAME
    SELECT 'delayed3min' AS mode, * FROM recent_delayed
    UNION ALL BY NAME
    SELECT 'avgdelay' AS mode, average_delay AS average FROM avg_recent_delay
    UNION ALL BY NAME
    SELECT 'avganntime' AS mode, average_gap_ms AS average FROM avg_report_gap
)
