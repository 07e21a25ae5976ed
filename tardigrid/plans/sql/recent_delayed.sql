-- The five vehicles last reported as delayed in the final three minutes of the capture files.
-- Uses: captured
SELECT id, max(lastupdate) AS lastupdate
FROM captured
WHERE isinactive = 'false'
    AND delay > 0
    AND lastupdate > (SELECT max(lastupdate) FROM captured WHERE isinactive = 'false') - 180000
GROUP BY id
ORDER BY 2 DESC, id NULLS FIRST
LIMIT 5
