-- Each vehicle's latest state in the archive, unless the capture files have a strictly newer one.
-- Uses: track, captured
SELECT id,
    CASE WHEN stored THEN 'kept' WHEN bool_or(stored) OVER (PARTITION BY id) THEN 'updated'
        ELSE 'inserted' END AS action,
    lastupdate, lineid, laststopid, delay
FROM (
    SELECT id, lastupdate, lineid, laststopid, delay, true AS stored FROM track
    UNION ALL BY NAME
    SELECT id, lastupdate, lineid, laststopid, delay, false AS stored, file_name, line_no
    FROM captured
    WHERE isinactive = 'false' AND id IS NOT NULL AND lastupdate IS NOT NULL
)
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY lastupdate DESC, stored DESC, file_name DESC, line_no DESC
) = 1
