-- Each sighting of an active vehicle heading north, in the feed.
-- Uses: received
SELECT DISTINCT id, bearing, lastupdate
FROM received
WHERE isinactive = 'false' AND (bearing BETWEEN 0 AND 45 OR bearing BETWEEN 315 AND 360)
