-- Each train's runs of reports from the same stop.
-- Uses: track
SELECT id, visit_no, laststopid, min(lastupdate) AS valid_from,
    lead(min(lastupdate)) OVER (PARTITION BY id ORDER BY visit_no) AS valid_to,
    first(delay ORDER BY lastupdate) AS delay, count(*) AS report_count
FROM (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY id ORDER BY lastupdate) AS visit_no
    FROM (
        SELECT *, laststopid IS DISTINCT FROM lag(laststopid) OVER train AS opens
        FROM track
        WHERE vtype = 5 AND laststopid IS NOT NULL
        WINDOW train AS (PARTITION BY id ORDER BY lastupdate)
    )
)
GROUP BY id, visit_no, laststopid
