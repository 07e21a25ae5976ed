-- The archived reports of vehicles in service.
-- Uses: archived
SELECT * EXCLUDE (geometry) FROM archived WHERE isinactive = 'false'
