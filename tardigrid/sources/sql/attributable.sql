-- The archived reports that have a vehicle and a time, with their hour and day.
-- Uses: archived
SELECT *,
    lastupdate // 3600000 * 3600000 AS hour_start,
    DATE '1970-01-01' + CAST(lastupdate // 86400000 AS INTEGER) AS event_date
FROM archived
WHERE id IS NOT NULL AND lastupdate IS NOT NULL
