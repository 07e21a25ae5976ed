-- The durations and the delay gained on the hops between each two stops.
-- Uses: hops
SELECT from_stop, to_stop, count(*) AS hop_count,
    list(duration_ms ORDER BY duration_ms)[(count(*) + 1) // 2] AS median_ms,
    max(duration_ms) AS max_ms, avg(delay_gain) AS average_delay_gain
FROM hops
GROUP BY from_stop, to_stop
