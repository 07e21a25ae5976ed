-- Per stop, the lower median latitude and longitude of the arrivals that come from a real place.
-- Uses: stop_reports, positions
SELECT laststopid AS stop_id, quantile_disc(lat, 0.5) AS lat, quantile_disc(lng, 0.5) AS lng,
    count(*) AS arrival_count
FROM stop_reports
SEMI JOIN positions USING (id, lastupdate)
WHERE laststopid <> stop_before
GROUP BY laststopid
