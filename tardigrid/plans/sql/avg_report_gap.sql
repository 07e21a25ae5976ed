-- The mean gap between the two newest reports of the ten vehicles heard last in the capture files.
-- Uses: captured
SELECT avg(times[1] - times[2]) AS average_gap_ms
FROM (
    SELECT list(lastupdate ORDER BY lastupdate DESC) AS times
    FROM captured
    WHERE isinactive = 'false' AND lastupdate IS NOT NULL
    GROUP BY id
    ORDER BY max(lastupdate) DESC, id NULLS FIRST
    LIMIT 10
)
