-- The pairs of one line and destination within 100 m of each other in a ten-second slot.
-- Uses: positions
WITH slotted AS (
    SELECT id, lineid, finalstopid, lat, lng, lastupdate // 10000 * 10000 AS slot
    FROM positions
    QUALIFY row_number() OVER (PARTITION BY id, slot ORDER BY lastupdate DESC) = 1
)
SELECT lineid, finalstopid, a.id AS id_a, b.id AS id_b, count(*) AS slot_count,
    min(slot) AS first_slot, max(slot) AS last_slot
FROM slotted AS a
JOIN slotted AS b USING (lineid, finalstopid, slot)
WHERE a.id < b.id
    AND 2 * 6371000 * asin(least(1, sqrt(
        pow(sin(radians(b.lat - a.lat) / 2), 2)
        + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lng - a.lng) / 2), 2)
    ))) <= 100
GROUP BY ALL
