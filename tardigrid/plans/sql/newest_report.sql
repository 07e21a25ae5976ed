-- The newest time of a vehicle in service.
-- Uses: active_reports
SELECT max(lastupdate) AS newest FROM active_reports
