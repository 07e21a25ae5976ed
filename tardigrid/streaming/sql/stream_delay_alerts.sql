-- The reports, newer than all that came before, at which a vehicle turns delayed or on time.
-- Uses: received
SELECT message_id, id, if(delay > 0, 'raised', 'cleared') AS kind, lastupdate, delay
FROM (
    SELECT message_id, id, lastupdate, delay
    FROM received
    WHERE isinactive = 'false' AND id IS NOT NULL AND lastupdate IS NOT NULL AND delay IS NOT NULL
    WINDOW earlier AS (
        PARTITION BY id ORDER BY message_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
    QUALIFY lastupdate > coalesce(max(lastupdate) OVER earlier, -1)
)
QUALIFY (delay > 0) <> lag(delay > 0, 1, false) OVER (PARTITION BY id ORDER BY message_id)
