-- The readable lines of the feed, typed.
-- Uses: received
SELECT message_id, id, vtype, ltype, lat, lng, bearing, lineid, linename, routeid, course,
    CASE lf WHEN 'true' THEN true WHEN 'false' THEN false END AS lf,
    delay, laststopid, finalstopid,
    CASE isinactive WHEN 'true' THEN true WHEN 'false' THEN false END AS isinactive,
    lastupdate, globalid,
    make_timestamp(lastupdate * 1000) AS event_time,
    CAST(make_timestamp(lastupdate * 1000) AS DATE) AS event_date
FROM received
WHERE readable
