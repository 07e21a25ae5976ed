-- The lines of the capture files, parsed.
-- Uses: parsed
SELECT * FROM parsed WHERE origin = 'capture'
