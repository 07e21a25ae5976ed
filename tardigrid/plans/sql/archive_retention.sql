-- The archived rows that have a reason to stay, each with the first that applies.
-- Uses: archived
WITH dated AS (
    SELECT report_id, id, lastupdate, vtype, isinactive = 'false' AS active,
        DATE '1970-01-01' + (lastupdate // 86400000)::INT AS event_date
    FROM archived
)
SELECT report_id, id, lastupdate, event_date,
    CASE
        WHEN lastupdate IS NULL THEN 'undated'
        WHEN coalesce(event_date >= (SELECT max(event_date) - 1 FROM dated WHERE active), true)
            THEN 'recent'
        WHEN active AND dense_rank() OVER (PARTITION BY id, active ORDER BY lastupdate DESC) <= 2
            THEN 'latest'
        WHEN active AND vtype = 5
            AND lastupdate = max(lastupdate) OVER (PARTITION BY id, active, vtype) THEN 'train'
    END AS reason
FROM dated
QUALIFY reason IS NOT NULL
