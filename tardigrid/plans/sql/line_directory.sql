-- Per line, the label that most vehicles showed, its number of labels, and when it was served.
-- Uses: attributable
SELECT lineid,
    first(linename ORDER BY vehicles DESC, linename) FILTER (linename IS NOT NULL) AS linename,
    count(linename) AS label_count, min(first_seen) AS first_seen, max(last_seen) AS last_seen
FROM (
    SELECT lineid, linename, count(DISTINCT id) AS vehicles,
        min(lastupdate) AS first_seen, max(lastupdate) AS last_seen
    FROM attributable
    WHERE isinactive = 'false' AND lineid IS NOT NULL
    GROUP BY lineid, linename
)
GROUP BY lineid
