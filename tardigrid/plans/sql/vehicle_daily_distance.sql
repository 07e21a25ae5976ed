-- The legs between each vehicle's consecutive positions per day, those above 100 m/s apart.
-- Uses: positions
SELECT id, event_date,
    count(*) FILTER (NOT jump) AS leg_count,
    count(*) FILTER (jump) AS jump_count,
    coalesce(sum(metres) FILTER (NOT jump), 0) AS distance_m,
    CAST(coalesce(sum(gap) FILTER (NOT jump), 0) AS BIGINT) AS duration_ms
FROM (
    SELECT *,
        2 * 6371000 * asin(least(1, sqrt(
            pow(sin(radians(lat - from_lat) / 2), 2)
            + cos(radians(from_lat)) * cos(radians(lat)) * pow(sin(radians(lng - from_lng) / 2), 2)
        ))) AS metres,
        metres / (gap / 1000) > 100 AS jump
    FROM (
        SELECT *, lastupdate - lag(lastupdate) OVER vehicle AS gap,
            lag(lat) OVER vehicle AS from_lat, lag(lng) OVER vehicle AS from_lng
        FROM positions
        WINDOW vehicle AS (PARTITION BY id ORDER BY lastupdate)
    )
    WHERE gap <= 180000
)
GROUP BY id, event_date
