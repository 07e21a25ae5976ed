-- Every two consecutive arrivals of a session.
-- Uses: stop_reports
SELECT id, lastupdate AS start_time, laststopid AS from_stop,
    lead(laststopid) OVER arrivals AS to_stop,
    lead(lastupdate) OVER arrivals - lastupdate AS duration_ms,
    lead(delay) OVER arrivals - delay AS delay_gain
FROM stop_reports
WHERE laststopid <> stop_before
WINDOW arrivals AS (PARTITION BY id, spell ORDER BY lastupdate)
QUALIFY to_stop IS NOT NULL
