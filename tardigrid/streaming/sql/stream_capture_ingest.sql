-- The lines, reports and active times of each capture file.
-- Uses: captured
SELECT file_name,
    count(*) AS line_count,
    count(*) FILTER (readable) AS report_count,
    count(*) FILTER (NOT readable) AS rejected_count,
    count(*) FILTER (isinactive = 'false') AS active_count,
    min(lastupdate) FILTER (isinactive = 'false') AS first_time,
    max(lastupdate) FILTER (isinactive = 'false') AS last_time
FROM captured
GROUP BY file_name
