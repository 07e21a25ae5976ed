-- Per stop and ordered pair of lines, the waits from each arrival of one for the next of the other.
-- Uses: stop_reports
WITH arrivals AS (
    SELECT laststopid AS stop_id, lineid, id, lastupdate
    FROM stop_reports
    WHERE laststopid <> stop_before AND lineid IS NOT NULL
), waits AS (
    SELECT a.stop_id, a.lineid AS from_line, b.lineid AS to_line,
        min(b.lastupdate - a.lastupdate)
            FILTER (b.lastupdate - a.lastupdate BETWEEN 0 AND 1800000) AS wait
    FROM arrivals a JOIN arrivals b ON a.stop_id = b.stop_id AND a.lineid <> b.lineid
    GROUP BY a.stop_id, a.lineid, b.lineid, a.id, a.lastupdate
)
SELECT stop_id, from_line, to_line, count(*) AS arrival_count, count(wait) AS connection_count,
    quantile_disc(wait, 0.5) AS median_wait_ms, max(wait) AS max_wait_ms
FROM waits
GROUP BY stop_id, from_line, to_line
