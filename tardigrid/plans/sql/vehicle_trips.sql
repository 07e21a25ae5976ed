-- The longest runs of reports with one line and destination that lie at most three minutes apart.
-- Uses: track
SELECT id, min(lastupdate) AS start_time, max(lastupdate) AS end_time, lineid, finalstopid,
    first(delay ORDER BY lastupdate) AS start_delay, last(delay ORDER BY lastupdate) AS end_delay,
    count(*) AS report_count, count(DISTINCT laststopid) AS stop_count
FROM (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY id ORDER BY lastupdate) AS trip
    FROM (
        SELECT *,
            (
                lineid = lag(lineid) OVER vehicle
                AND finalstopid = lag(finalstopid) OVER vehicle
                AND lastupdate - lag(lastupdate) OVER vehicle <= 180000
            ) IS NOT TRUE AS opens
        FROM track
        WHERE lineid IS NOT NULL AND finalstopid IS NOT NULL
        WINDOW vehicle AS (PARTITION BY id ORDER BY lastupdate)
    )
)
GROUP BY id, trip, lineid, finalstopid
