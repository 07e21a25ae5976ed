-- The reports that name a stop, with the vehicle's session and its previous stop in that session.
-- Uses: track
SELECT *, count(*) FILTER (stop_before IS NULL) OVER (PARTITION BY id ORDER BY lastupdate) AS spell
FROM (
    SELECT *,
        CASE WHEN lastupdate - lag(lastupdate) OVER vehicle <= 180000
            THEN lag(laststopid) OVER vehicle END AS stop_before
    FROM track
    WHERE laststopid IS NOT NULL
    WINDOW vehicle AS (PARTITION BY id ORDER BY lastupdate)
)
