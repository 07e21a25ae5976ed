-- The longest runs of a vehicle's timely reports that lie at most three minutes apart.
-- Uses: timely
SELECT id, min(lastupdate) AS start_time, max(lastupdate) AS end_time, count(*) AS report_count,
    max(delay) AS max_delay
FROM (
    SELECT *, count(*) FILTER (gap > 180000) OVER (PARTITION BY id ORDER BY lastupdate) AS spell
    FROM (
        SELECT id, lastupdate, delay,
            lastupdate - lag(lastupdate) OVER (PARTITION BY id ORDER BY lastupdate) AS gap
        FROM timely
    )
)
GROUP BY id, spell
