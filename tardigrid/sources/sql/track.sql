-- One active report per vehicle and time: the last to arrive.
-- Uses: attributable
SELECT *
FROM attributable
WHERE isinactive = 'false'
QUALIFY row_number() OVER (PARTITION BY id, lastupdate ORDER BY report_id DESC) = 1
