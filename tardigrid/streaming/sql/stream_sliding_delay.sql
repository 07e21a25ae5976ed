-- Each line's delay in the three-minute windows that start every ten seconds.
-- Uses: timely
SELECT window_start, lineid, count(*) AS report_count, count(*) FILTER (delay > 0) AS delayed_count,
    avg(delay) AS average_delay, max(delay) AS max_delay
FROM (
    SELECT lastupdate, lineid, delay,
        (lastupdate // 10000 - unnest(range(20))) * 10000 AS window_start
    FROM timely
)
WHERE lastupdate < window_start + 180000
GROUP BY window_start, lineid
