-- The silences of over three minutes that follow an active report and end with another report.
-- Uses: attributable
SELECT id, lastupdate AS silent_from, lead(lastupdate) OVER vehicle AS silent_until,
    silent_until - silent_from AS silent_ms,
    laststopid AS stop_before, lead(laststopid) OVER vehicle AS stop_after
FROM (
    SELECT *
    FROM attributable
    QUALIFY row_number() OVER (PARTITION BY id, lastupdate ORDER BY report_id DESC) = 1
)
WINDOW vehicle AS (PARTITION BY id ORDER BY lastupdate)
QUALIFY isinactive = 'false' AND silent_ms > 180000
