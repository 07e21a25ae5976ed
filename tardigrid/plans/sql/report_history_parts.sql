-- All report times of each vehicle, in order, per quarter of an hour.
-- Uses: active_reports
SELECT id, lastupdate // 900000 * 900000 AS part_start, count(*) AS report_count,
    string_agg(lastupdate, ',' ORDER BY lastupdate) AS history
FROM active_reports
WHERE lastupdate IS NOT NULL
GROUP BY id, part_start
