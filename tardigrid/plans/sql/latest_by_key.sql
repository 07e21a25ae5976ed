-- Each vehicle's latest active report.
-- Uses: active_reports
SELECT id, lastupdate, report_id, vtype, lineid, linename, lat, lng, bearing, delay, laststopid,
    finalstopid
FROM active_reports
WHERE lastupdate IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY lastupdate DESC, report_id DESC) = 1
