-- The lines of the feed and those inside the capture files, told apart by origin.
SELECT 'feed' AS origin, message_id, value,
    CAST(floor(epoch_us(received_at) / 1000) AS BIGINT) AS received_ms
FROM feed_lines
UNION ALL BY NAME
SELECT 'capture' AS origin, *,
    CASE WHEN json_type(envelope, '$.value') = 'VARCHAR' THEN envelope ->> '$.value' END AS value
FROM (SELECT *, CASE WHEN json_valid(raw_line) THEN raw_line END AS envelope FROM capture_lines)
