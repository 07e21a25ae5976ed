-- Deliveries and vehicles within 45 degrees of each compass direction, per line.
-- Uses: active_reports
SELECT centre, lineid, count(DISTINCT report_id) AS report_count,
    count(DISTINCT id) AS vehicle_count
FROM (SELECT *, unnest([0, 90, 180, 270]) AS centre FROM active_reports)
WHERE bearing BETWEEN 0 AND 360 AND least(abs(bearing - centre), 360 - abs(bearing - centre)) <= 45
GROUP BY centre, lineid
