-- Each state that a train ever had at the end of ten seconds, with the first trigger to show it.
-- Uses: received
SELECT min(trigger_at) AS trigger_at, id, lastupdate, laststopid
FROM (
    SELECT triggers.trigger_at, id, lastupdate, laststopid
    FROM (SELECT DISTINCT trigger_at FROM received) AS triggers
    JOIN received ON received.trigger_at <= triggers.trigger_at
    WHERE isinactive = 'false' AND vtype = 5 AND lastupdate IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY triggers.trigger_at, id ORDER BY lastupdate DESC, laststopid DESC NULLS LAST
    ) = 1
)
GROUP BY id, lastupdate, laststopid
