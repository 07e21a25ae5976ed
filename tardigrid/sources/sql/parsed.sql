-- Every row of `lines` with the clean attributes of the report in its value.
-- Uses: lines
SELECT * REPLACE (
    CASE WHEN isfinite(lat) THEN lat END AS lat,
    CASE WHEN isfinite(lng) THEN lng END AS lng,
    CASE WHEN isfinite(bearing) THEN bearing END AS bearing,
    CASE WHEN isfinite(delay) THEN delay END AS delay,
    CASE WHEN regexp_full_match(lastupdate, '[0-9]{1,13}')
        THEN try_cast(lastupdate AS BIGINT) END AS lastupdate
)
FROM (
    SELECT
        *,
        a IS NOT NULL AS readable,
        CASE WHEN json_type(a, '$.id') NOT IN ('OBJECT', 'ARRAY')
            THEN a ->> '$.id' END AS id,
        CASE WHEN json_type(a, '$.vtype') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(a ->> '$.vtype' AS INTEGER) END AS vtype,
        CASE WHEN json_type(a, '$.ltype') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(a ->> '$.ltype' AS INTEGER) END AS ltype,
        CASE WHEN json_type(a, '$.lat') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN try_cast(a ->> '$.lat' AS DOUBLE) END AS lat,
        CASE WHEN json_type(a, '$.lng') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN try_cast(a ->> '$.lng' AS DOUBLE) END AS lng,
        CASE WHEN json_type(a, '$.bearing') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN try_cast(a ->> '$.bearing' AS DOUBLE) END AS bearing,
        CASE WHEN json_type(a, '$.lineid') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(a ->> '$.lineid' AS INTEGER) END AS lineid,
        CASE WHEN json_type(a, '$.linename') NOT IN ('OBJECT', 'ARRAY')
            THEN a ->> '$.linename' END AS linename,
        CASE WHEN json_type(a, '$.routeid') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(a ->> '$.routeid' AS INTEGER) END AS routeid,
        CASE WHEN json_type(a, '$.course') NOT IN ('OBJECT', 'ARRAY')
            THEN a ->> '$.course' END AS course,
        CASE WHEN json_type(a, '$.lf') NOT IN ('OBJECT', 'ARRAY')
            THEN a ->> '$.lf' END AS lf,
        CASE WHEN json_type(a, '$.delay') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN try_cast(a ->> '$.delay' AS DOUBLE) END AS delay,
        CASE WHEN json_type(a, '$.laststopid') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(a ->> '$.laststopid' AS INTEGER) END AS laststopid,
        CASE WHEN json_type(a, '$.finalstopid') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(a ->> '$.finalstopid' AS INTEGER) END AS finalstopid,
        CASE WHEN json_type(a, '$.isinactive') NOT IN ('OBJECT', 'ARRAY')
            THEN a ->> '$.isinactive' END AS isinactive,
        CASE WHEN json_type(a, '$.lastupdate') NOT IN ('OBJECT', 'ARRAY')
            THEN a ->> '$.lastupdate' END AS lastupdate,
        CASE WHEN json_type(a, '$.globalid') NOT IN ('OBJECT', 'ARRAY')
            THEN a ->> '$.globalid' END AS globalid
    FROM (
        SELECT *,
            CASE WHEN json_type(payload, '$.attributes') = 'OBJECT'
                THEN json_extract(payload, '$.attributes') END AS a
        FROM (SELECT *, CASE WHEN json_valid(value) THEN value END AS payload FROM lines)
    )
)
