-- The feed's delayed reports above the 95th percentile of their line's archived delays.
-- Uses: received, track
SELECT message_id, id, lineid, lastupdate, delay, usual_delay
FROM received
JOIN (
    SELECT lineid, list(delay ORDER BY delay)[(95 * count(*) + 99) // 100] AS usual_delay
    FROM track
    WHERE delay IS NOT NULL
    GROUP BY lineid
) USING (lineid)
WHERE isinactive = 'false' AND id IS NOT NULL AND lastupdate IS NOT NULL
    AND delay > 0 AND delay > usual_delay
