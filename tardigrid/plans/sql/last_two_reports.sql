-- Each vehicle's two newest times, and the gap between them with and without repeats.
-- Uses: active_reports
SELECT id, times[1] AS newest, times[2] AS previous, times[1] - times[2] AS gap_ms,
    different[1] - different[2] AS distinct_gap_ms
FROM (
    SELECT id, list(lastupdate ORDER BY lastupdate DESC) AS times,
        list(DISTINCT lastupdate ORDER BY lastupdate DESC) AS different
    FROM active_reports
    WHERE lastupdate IS NOT NULL
    GROUP BY id
)
