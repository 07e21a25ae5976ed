-- The five vehicles last reported as delayed within three minutes of the last line's arrival.
-- Uses: received
SELECT id, max(lastupdate) AS lastupdate
FROM received
WHERE isinactive = 'false'
    AND delay > 0
    AND lastupdate > (SELECT max(received_ms) FROM received) - 180000
GROUP BY id
ORDER BY 2 DESC, id NULLS FIRST
LIMIT 5
