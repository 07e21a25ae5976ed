-- For each stop, the station with the least total of median hop times. A better offer replaces
-- the stop's row until none is left.
-- Uses: stop_reports, segment_travel_times
WITH RECURSIVE best (stop_id, travel_ms, station_id) USING KEY (stop_id) AS (
    SELECT DISTINCT laststopid, CAST(0 AS BIGINT), laststopid FROM stop_reports WHERE vtype = 5
    UNION ALL
    SELECT from_stop, onward.travel_ms + median_ms, onward.station_id
    FROM best AS onward
    JOIN segment_travel_times ON to_stop = onward.stop_id
    LEFT JOIN recurring.best AS known ON known.stop_id = from_stop
    WHERE known.stop_id IS NULL
        OR (onward.travel_ms + median_ms, onward.station_id) < (known.travel_ms, known.station_id)
    QUALIFY row_number() OVER (
        PARTITION BY from_stop ORDER BY onward.travel_ms + median_ms, onward.station_id
    ) = 1
)
SELECT stop_id, station_id, travel_ms
FROM (SELECT DISTINCT laststopid AS stop_id FROM stop_reports)
LEFT JOIN best USING (stop_id)
