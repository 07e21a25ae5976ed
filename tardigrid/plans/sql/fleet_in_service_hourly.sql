-- Vehicles heard, in service, idle throughout and low-floor, per hour and type.
-- Uses: attributable
SELECT hour_start, vtype,
    count(DISTINCT id) AS heard_count,
    count(DISTINCT id) FILTER (isinactive = 'false') AS active_count,
    heard_count - count(DISTINCT id) FILTER (isinactive IS DISTINCT FROM 'true') AS idle_count,
    count(DISTINCT id) FILTER (isinactive = 'false' AND lf = 'true') AS low_floor_count
FROM attributable
GROUP BY hour_start, vtype
