-- The time between consecutive arrivals per line, destination, stop and day.
-- Uses: stop_reports
SELECT lineid, finalstopid, laststopid, event_date, count(*) AS arrival_count,
    min(headway) AS min_headway_ms,
    list(headway ORDER BY headway NULLS LAST)[count(*) // 2] AS median_headway_ms,
    max(headway) AS max_headway_ms
FROM (
    SELECT *,
        lastupdate - lag(lastupdate) OVER (
            PARTITION BY lineid, finalstopid, laststopid, event_date ORDER BY lastupdate
        ) AS headway
    FROM stop_reports
    WHERE laststopid <> stop_before AND lineid IS NOT NULL AND finalstopid IS NOT NULL
)
GROUP BY lineid, finalstopid, laststopid, event_date
HAVING count(*) > 1
