-- Every train in the capture files, with the time and stop of its latest report.
-- Uses: captured
SELECT id, lastupdate, CASE WHEN lastupdate IS NOT NULL THEN laststopid END AS laststopid
FROM captured
WHERE isinactive = 'false' AND vtype = 5
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY lastupdate DESC NULLS LAST, captured.laststopid DESC NULLS LAST
) = 1
