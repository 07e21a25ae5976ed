-- Per vehicle, the lower median of arrival time minus report time, over its active reports.
-- Uses: received
SELECT id, count(*) AS report_count, quantile_disc(received_ms - lastupdate, 0.5) AS behind_ms,
    abs(behind_ms) > 180000 AS wrong_clock
FROM received
WHERE isinactive = 'false' AND id IS NOT NULL AND lastupdate IS NOT NULL
GROUP BY id
