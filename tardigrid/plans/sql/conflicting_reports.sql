-- The instants with more than one version of a vehicle's bearing, delay and stop.
-- Uses: attributable
SELECT id, lastupdate,
    count(DISTINCT (bearing, delay, laststopid)) AS version_count,
    count(DISTINCT report_id) AS delivery_count,
    min(delay) AS min_delay,
    max(delay) AS max_delay
FROM attributable
WHERE isinactive = 'false'
GROUP BY id, lastupdate
HAVING version_count > 1
