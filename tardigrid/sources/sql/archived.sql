-- The archive with numeric times and finite numbers.
SELECT * REPLACE (
    CASE WHEN isfinite(lat) THEN lat END AS lat,
    CASE WHEN isfinite(lng) THEN lng END AS lng,
    CASE WHEN isfinite(bearing) THEN bearing END AS bearing,
    CASE WHEN isfinite(delay) THEN delay END AS delay,
    CASE WHEN regexp_full_match(lastupdate, '[0-9]{1,13}')
        THEN try_cast(lastupdate AS BIGINT) END AS lastupdate
)
FROM reports
