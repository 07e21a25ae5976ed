-- Per line, the least-squares line from a vehicle's delay to its delay three minutes later.
-- Uses: track
WITH minutes AS (
    SELECT id, lineid, delay, lastupdate // 60000 AS minute
    FROM track
    WHERE delay IS NOT NULL AND lineid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, minute ORDER BY lastupdate DESC) = 1
),
examples AS (
    SELECT lineid, earlier.delay AS x, later.delay AS y
    FROM minutes AS earlier
    JOIN (SELECT * REPLACE (minute - 3 AS minute) FROM minutes) AS later USING (id, lineid, minute)
),
fits AS (
    SELECT lineid, regr_intercept(y, x) AS a, regr_slope(y, x) AS b
    FROM examples
    GROUP BY lineid
    HAVING count(DISTINCT x) > 1
)
SELECT lineid, example_count,
    if(abs(a) <= 1e-6, 0, a) AS intercept,
    if(abs(b) <= 1e-6, 0, b) AS slope,
    if(residual <= 1e-6, 0, residual) AS rmse
FROM (
    SELECT lineid, a, b, count(*) AS example_count, sqrt(avg(pow(y - a - b * x, 2))) AS residual
    FROM examples
    JOIN fits USING (lineid)
    GROUP BY lineid, a, b
)
