-- One report per vehicle and time: from the archive if it has one, else from the capture files.
-- Uses: archived, captured
SELECT id, lastupdate, CAST(make_timestamp(lastupdate * 1000) AS DATE) AS event_date, source,
    isinactive, laststopid, delay, globalid
FROM (
    SELECT *, 'archive' AS source FROM archived
    UNION ALL BY NAME
    SELECT *, 'capture' AS source FROM captured
)
WHERE id IS NOT NULL AND lastupdate IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id, lastupdate ORDER BY source, report_id DESC, file_name DESC, line_no DESC
) = 1
