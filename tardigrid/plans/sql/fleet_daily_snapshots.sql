-- Each vehicle's latest report on or before every day that has a report.
-- Uses: track
SELECT snapshot_date, id, lastupdate, lineid, laststopid, delay,
    event_date < snapshot_date AS carried
FROM track
JOIN (SELECT DISTINCT event_date AS snapshot_date FROM track) ON event_date <= snapshot_date
QUALIFY row_number() OVER (PARTITION BY snapshot_date, id ORDER BY lastupdate DESC) = 1
