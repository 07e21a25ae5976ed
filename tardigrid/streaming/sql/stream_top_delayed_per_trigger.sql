-- At the end of every ten seconds with a line, the five most delayed vehicles by all lines so far.
-- Uses: received
SELECT trigger_at,
    CAST(row_number() OVER edition AS INTEGER) AS place, id, lastupdate, delay
FROM (
    SELECT triggers.trigger_at, id, lastupdate, delay
    FROM (SELECT DISTINCT trigger_at FROM received) AS triggers
    JOIN received ON received.trigger_at <= triggers.trigger_at
    WHERE isinactive = 'false' AND lastupdate IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY triggers.trigger_at, id ORDER BY lastupdate DESC, delay DESC NULLS LAST
    ) = 1
)
WHERE delay > 0
WINDOW edition AS (PARTITION BY trigger_at ORDER BY delay DESC, id NULLS FIRST)
QUALIFY place <= 5
