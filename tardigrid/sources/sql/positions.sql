-- The reports of the track that come from a real place.
-- Uses: track
SELECT *
FROM track
WHERE lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180 AND NOT (lat = 0 AND lng = 0)
