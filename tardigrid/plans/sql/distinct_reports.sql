-- One row for each set of archived rows whose seventeen attributes are equal.
SELECT min(report_id) AS report_id, id, lastupdate, globalid, count(*) AS copy_count
FROM reports
GROUP BY id, vtype, ltype, lineid, linename, routeid, course, lf, laststopid, finalstopid,
    isinactive, lastupdate, globalid,
    CASE WHEN isfinite(lat) THEN lat END,
    CASE WHEN isfinite(lng) THEN lng END,
    CASE WHEN isfinite(bearing) THEN bearing END,
    CASE WHEN isfinite(delay) THEN delay END
