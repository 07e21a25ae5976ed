-- The five most delayed vehicles of each line, by their latest report.
-- Uses: latest_by_key
SELECT lineid,
    CAST(row_number() OVER (PARTITION BY lineid ORDER BY delay DESC, id) AS INTEGER) AS place,
    id, lastupdate, delay
FROM latest_by_key
WHERE id IS NOT NULL AND delay > 0
QUALIFY place <= 5
