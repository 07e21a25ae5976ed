-- The feed's active reports that have a vehicle and were made within three minutes of arrival.
-- Uses: received
SELECT *
FROM received
WHERE isinactive = 'false' AND id IS NOT NULL AND abs(lastupdate - received_ms) <= 180000
