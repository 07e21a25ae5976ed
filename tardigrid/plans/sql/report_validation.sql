-- Each archived report with each rule that it breaks.
-- Uses: archived
SELECT report_id, 'no_id' AS rule FROM archived WHERE coalesce(id, '') = ''
UNION
SELECT report_id, 'bad_time' FROM archived WHERE lastupdate IS NULL
UNION
SELECT report_id, 'bad_flag' FROM archived WHERE (isinactive IN ('true', 'false')) IS NOT TRUE
UNION
SELECT report_id, 'bad_bearing'
FROM archived
WHERE (bearing = -1 OR bearing BETWEEN 0 AND 360) IS NOT TRUE
UNION
SELECT report_id, 'no_delay' FROM archived WHERE delay IS NULL
UNION
SELECT report_id, 'bad_position'
FROM archived
WHERE lat IS NULL OR lng IS NULL OR abs(lat) > 90 OR abs(lng) > 180 OR (lat = 0 AND lng = 0)
UNION
SELECT report_id, 'bad_geometry'
FROM archived
WHERE geometry IS NOT NULL AND (
    geometry.spatialreference.wkid IS DISTINCT FROM 4326
    OR CASE WHEN isfinite(geometry.x) THEN geometry.x END IS DISTINCT FROM lng
    OR CASE WHEN isfinite(geometry.y) THEN geometry.y END IS DISTINCT FROM lat
)
