-- Each sighting of an active vehicle heading north, in the capture files.
-- Uses: captured
SELECT DISTINCT id, bearing, lastupdate
FROM captured
WHERE isinactive = 'false' AND (bearing BETWEEN 0 AND 45 OR bearing BETWEEN 315 AND 360)
