-- The checked payment attempts that arrived within ten minutes of their own time.
-- uses: checked_attempts
SELECT * FROM checked_attempts WHERE abs(epoch_us(received_at) - epoch_us(ts)) <= 600000000
