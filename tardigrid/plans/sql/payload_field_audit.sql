-- How many readable feed lines have each attribute in each JSON type, or lack a declared one.
-- Uses: received
SELECT field,
    CASE json_type(a, '/' || replace(replace(field, '~', '~0'), '/', '~1'))
        WHEN 'VARCHAR' THEN 'string'
        WHEN 'BOOLEAN' THEN 'boolean'
        WHEN 'NULL' THEN 'null'
        WHEN 'OBJECT' THEN 'object'
        WHEN 'ARRAY' THEN 'array'
        ELSE if(list_contains(json_keys(a), field), 'number', 'missing')
    END AS json_type,
    list_contains(names, field) AS declared,
    count(*) AS line_count
FROM (
    SELECT a,
        [
            'id', 'vtype', 'ltype', 'lat', 'lng', 'bearing', 'lineid', 'linename', 'routeid',
            'course', 'lf', 'delay', 'laststopid', 'finalstopid', 'isinactive', 'lastupdate',
            'globalid'
        ] AS names,
        unnest(list_distinct(json_keys(a) || names)) AS field
    FROM received
    WHERE readable
)
GROUP BY ALL
