-- The vehicles whose latest report is active and within three minutes of the newest active one.
-- Uses: received
SELECT id, lastupdate, lineid, lat, lng, bearing, delay
FROM received
WHERE id IS NOT NULL AND lastupdate IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY lastupdate DESC, message_id DESC) = 1
    AND isinactive = 'false'
    AND lastupdate > max(lastupdate) FILTER (isinactive = 'false') OVER () - 180000
