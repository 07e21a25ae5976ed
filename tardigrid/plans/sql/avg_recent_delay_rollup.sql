-- The mean current delay per line, per vehicle type and in all.
-- Uses: latest_by_key
SELECT ['line', 'type', 'all'][1 + grouping(vtype) + grouping(lineid)] AS level, vtype, lineid,
    count(*) AS vehicle_count,
    count(*) FILTER (delay > 0) AS delayed_count,
    avg(delay) AS average_delay
FROM latest_by_key
WHERE id IS NOT NULL
    AND delay IS NOT NULL
    AND lastupdate > (SELECT max(lastupdate) FROM latest_by_key WHERE id IS NOT NULL) - 180000
GROUP BY ROLLUP (vtype, lineid)
