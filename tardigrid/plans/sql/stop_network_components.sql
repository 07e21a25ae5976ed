-- For each stop, the least and the number of the stops that it can reach over links either way.
-- Uses: stop_reports
WITH RECURSIVE
links AS (
    SELECT stop_before AS here, laststopid AS there
    FROM stop_reports
    WHERE laststopid <> stop_before
    UNION
    SELECT laststopid, stop_before FROM stop_reports WHERE laststopid <> stop_before
),
reach AS (
    SELECT DISTINCT laststopid AS stop_id, laststopid AS reached FROM stop_reports
    UNION
    SELECT stop_id, there FROM reach JOIN links ON here = reached
)
SELECT stop_id, min(reached) AS component_id, count(*) AS stop_count FROM reach GROUP BY stop_id
