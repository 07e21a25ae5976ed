-- Each vehicle's latest values, last delay and last report as a train.
-- Uses: received
SELECT id,
    max(lastupdate) AS lastupdate,
    max(vtype) FILTER (lastupdate = newest) AS vtype,
    max(delay) FILTER (lastupdate = newest) AS delay,
    max(laststopid) FILTER (lastupdate = newest) AS laststopid,
    max(lastupdate) FILTER (delay > 0) AS delayed_at,
    max(lastupdate) FILTER (vtype = 5) AS train_at,
    max(laststopid) FILTER (vtype = 5 AND lastupdate = newest_of_type) AS train_stopid,
    count(*) AS report_count
FROM (
    SELECT *,
        max(lastupdate) OVER (PARTITION BY id) AS newest,
        max(lastupdate) OVER (PARTITION BY id, vtype) AS newest_of_type
    FROM received
    WHERE isinactive = 'false' AND lastupdate IS NOT NULL
)
GROUP BY id
