-- The mean latest delay after a cutoff set by the last arrival, and after one set by the first.
-- Uses: received
SELECT clock, cutoff, count(delay) AS vehicle_count, avg(delay) AS average_delay
FROM (
    SELECT clock, cutoff, delay
    FROM (
        SELECT 'moving' AS clock, max(received_ms) - 180000 AS cutoff FROM received
        UNION ALL
        SELECT 'start', min(received_ms) - 180000 FROM received
    )
    LEFT JOIN received ON isinactive = 'false' AND lastupdate > cutoff
    QUALIFY row_number() OVER (
        PARTITION BY clock, id ORDER BY lastupdate DESC, delay DESC NULLS LAST
    ) = 1
)
GROUP BY clock, cutoff
