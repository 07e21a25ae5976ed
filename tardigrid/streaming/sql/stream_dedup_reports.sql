-- Each timely report once.
-- Uses: timely
SELECT DISTINCT id, lastupdate, globalid, bearing, delay, laststopid FROM timely
