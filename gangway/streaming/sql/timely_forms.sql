-- The validated passenger forms that arrived within ten minutes of their own time.
-- uses: validate_passengers
SELECT DISTINCT form_id, f.uid, request_id, ts, valid
FROM passenger_forms f
JOIN validate_passengers USING (form_id)
WHERE abs(epoch_us(received_at) - epoch_us(ts)) <= 600000000
