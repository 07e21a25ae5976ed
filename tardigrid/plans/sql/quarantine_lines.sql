-- The capture lines without a readable report, each with the first reason that applies.
-- Uses: captured
SELECT file_name, line_no,
    CASE
        WHEN regexp_full_match(raw_line, '[ \t]*') THEN 'blank'
        WHEN json_type(envelope) IS DISTINCT FROM 'OBJECT' THEN 'bad_envelope'
        WHEN value IS NULL THEN 'no_value'
        WHEN json_type(payload) IS DISTINCT FROM 'OBJECT' THEN 'bad_payload'
        ELSE 'no_attributes'
    END AS reason,
    raw_line
FROM captured
WHERE NOT readable
