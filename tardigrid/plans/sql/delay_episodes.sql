-- The longest runs of delayed reports that lie at most three minutes apart.
-- Uses: track
SELECT id, min(lastupdate) AS start_time, max(lastupdate) AS end_time, count(*) AS report_count,
    max(delay) AS peak_delay, arg_max(heard_again, lastupdate) AS recovered
FROM (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY id ORDER BY lastupdate) AS episode
    FROM (
        SELECT id, lastupdate, delay,
            (lag(delay) OVER vehicle > 0 AND lastupdate - lag(lastupdate) OVER vehicle <= 180000)
                IS NOT TRUE AS opens,
            (lead(lastupdate) OVER vehicle - lastupdate <= 180000) IS TRUE AS heard_again
        FROM track
        WHERE delay IS NOT NULL
        WINDOW vehicle AS (PARTITION BY id ORDER BY lastupdate)
    )
    WHERE delay > 0
)
GROUP BY id, episode
