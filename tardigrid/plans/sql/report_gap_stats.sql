-- The gaps between each vehicle's consecutive reports.
-- Uses: track
SELECT id, count(gap) AS gap_count, min(gap) AS min_gap_ms,
    list(gap ORDER BY gap NULLS LAST)[(count(gap) + 1) // 2] AS median_gap_ms,
    max(gap) AS max_gap_ms, avg(gap) AS average_gap_ms
FROM (
    SELECT id, lastupdate - lag(lastupdate) OVER (PARTITION BY id ORDER BY lastupdate) AS gap
    FROM track
)
GROUP BY id
