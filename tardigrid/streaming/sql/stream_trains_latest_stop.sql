-- Every train in the feed, with the time and stop of its latest report.
-- Uses: received
SELECT id, lastupdate, CASE WHEN lastupdate IS NOT NULL THEN laststopid END AS laststopid
FROM received
WHERE isinactive = 'false' AND vtype = 5
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY lastupdate DESC NULLS LAST, received.laststopid DESC NULLS LAST
) = 1
