-- The mean latest delay of the vehicles heard in the final three minutes of the capture files.
-- Uses: captured
SELECT avg(delay) AS average_delay
FROM (
    SELECT delay
    FROM captured
    WHERE isinactive = 'false'
        AND lastupdate > (SELECT max(lastupdate) FROM captured WHERE isinactive = 'false') - 180000
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY lastupdate DESC, delay DESC NULLS LAST) = 1
)
