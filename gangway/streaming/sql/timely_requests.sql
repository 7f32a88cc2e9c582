-- The parsed requests that arrived within ten minutes of their own time.
-- uses: parsed_requests
SELECT * FROM parsed_requests WHERE abs(epoch_us(received_at) - epoch_us(ts)) <= 600000000
