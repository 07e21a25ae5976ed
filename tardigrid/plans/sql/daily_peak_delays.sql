-- Each day's five vehicles with the greatest delay at any time of it.
-- Uses: track
SELECT event_date,
    CAST(row_number() OVER (PARTITION BY event_date ORDER BY delay DESC, id) AS INTEGER) AS place,
    id, delay AS peak_delay, lastupdate AS peak_at, lineid
FROM (
    SELECT *
    FROM track
    WHERE delay > 0
    QUALIFY row_number() OVER (PARTITION BY event_date, id ORDER BY delay DESC, lastupdate) = 1
)
QUALIFY place <= 5
