-- The five vehicles in the capture files whose latest report has the greatest delay.
-- Uses: captured
SELECT *
FROM (
    SELECT id, lastupdate, delay
    FROM captured
    WHERE isinactive = 'false' AND lastupdate IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY lastupdate DESC, delay DESC NULLS LAST) = 1
)
WHERE delay > 0
ORDER BY delay DESC, id NULLS FIRST
LIMIT 5
