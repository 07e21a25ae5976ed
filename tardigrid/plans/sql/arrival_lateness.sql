-- Per vehicle, how late its reports arrive and how far behind those that arrived before them.
-- Uses: received
SELECT id,
    count(*) AS report_count,
    count(*) FILTER (received_ms - lastupdate > 180000) AS late_count,
    max(received_ms - lastupdate) AS max_lag_ms,
    count(*) FILTER (lastupdate < greatest_so_far) AS out_of_order_count,
    max(greatest_so_far - lastupdate) AS max_behind_ms
FROM (
    SELECT id, lastupdate, received_ms,
        max(lastupdate) OVER (PARTITION BY id ORDER BY message_id) AS greatest_so_far
    FROM received
    WHERE id IS NOT NULL AND lastupdate IS NOT NULL
)
GROUP BY id
