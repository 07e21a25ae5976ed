-- The active reports less than three minutes older than the newest.
-- Uses: active_reports, newest_report
SELECT report_id, id, lineid, delay, lastupdate,
    (SELECT newest FROM newest_report) - lastupdate AS age_ms
FROM active_reports
WHERE lastupdate > (SELECT newest FROM newest_report) - 180000
