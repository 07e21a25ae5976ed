-- Reports, vehicles and mean delay per hundredth of a degree.
-- Uses: positions
SELECT CAST(floor(lat * 100) AS INTEGER) AS cell_lat, CAST(floor(lng * 100) AS INTEGER) AS cell_lng,
    count(*) AS report_count,
    count(*) FILTER (delay > 0) AS delayed_count,
    count(DISTINCT id) AS vehicle_count,
    avg(delay) AS average_delay
FROM positions
WHERE delay IS NOT NULL
GROUP BY cell_lat, cell_lng
