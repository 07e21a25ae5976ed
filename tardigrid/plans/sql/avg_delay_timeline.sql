-- At every ten seconds, the mean of each vehicle's latest delay in the three minutes before.
-- Uses: track
SELECT as_of, count(*) AS vehicle_count, count(*) FILTER (delay > 0) AS delayed_count,
    avg(delay) AS average_delay
FROM (
    SELECT *
    FROM (
        SELECT id, lastupdate, delay, (lastupdate // 10000 + unnest(range(20))) * 10000 AS as_of
        FROM track
    )
    WHERE as_of - 180000 < lastupdate AND lastupdate <= as_of
    QUALIFY row_number() OVER (PARTITION BY as_of, id ORDER BY lastupdate DESC) = 1
)
GROUP BY as_of
