-- The mean gap between the two newest reports of the ten vehicles silent longest in the feed.
-- Uses: received
SELECT avg(times[1] - times[2]) AS average_gap_ms
FROM (
    SELECT list(lastupdate ORDER BY lastupdate DESC) AS times
    FROM received
    WHERE isinactive = 'false' AND lastupdate IS NOT NULL
    GROUP BY id
    ORDER BY max(lastupdate), id NULLS FIRST
    LIMIT 10
)
