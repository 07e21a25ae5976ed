-- The lines of the feed, parsed, each with the end of the ten seconds in which it arrived.
-- Uses: parsed
SELECT *, (received_ms // 10000 + 1) * 10000 AS trigger_at FROM parsed WHERE origin = 'feed'
