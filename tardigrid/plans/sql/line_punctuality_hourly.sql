-- Delay per line and hour, as means over the vehicles' own means.
-- Uses: track
SELECT lineid, hour_start, CAST(sum(heard) AS BIGINT) AS report_count, count(*) AS vehicle_count,
    max(worst) AS max_delay, avg(mean) AS average_delay, avg(late / heard) AS delayed_share
FROM (
    SELECT lineid, hour_start, count(*) AS heard, count(*) FILTER (delay > 0) AS late,
        max(delay) AS worst, avg(delay) AS mean
    FROM track
    WHERE delay IS NOT NULL
    GROUP BY lineid, hour_start, id
)
GROUP BY lineid, hour_start
