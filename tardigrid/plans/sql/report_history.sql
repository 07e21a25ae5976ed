-- All report times of each vehicle, in order.
-- Uses: active_reports
SELECT id, count(*) AS report_count, string_agg(lastupdate, ',' ORDER BY lastupdate) AS history
FROM active_reports
WHERE lastupdate IS NOT NULL
GROUP BY id
