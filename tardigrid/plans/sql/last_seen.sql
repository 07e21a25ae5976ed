-- When each vehicle was last heard in service, against the newest report of all.
-- Uses: active_reports
SELECT id, lastupdate, max(lastupdate) OVER () AS newest, newest - lastupdate AS silent_ms,
    silent_ms >= 180000 AS silent
FROM (SELECT id, max(lastupdate) AS lastupdate FROM active_reports GROUP BY id)
WHERE lastupdate IS NOT NULL
