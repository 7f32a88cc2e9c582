-- uses: append_messages, validate_passengers, screen_payments
WITH latest AS (
    SELECT
        message_id, uid, ts,
        (
            SELECT last(form_id ORDER BY f.ts, form_id) FROM passenger_forms f
            WHERE f.uid = m.uid AND f.ts BETWEEN m.ts - INTERVAL 24 HOURS AND m.ts
        ) AS form_id,
        (
            SELECT last(payment_id ORDER BY p.ts, payment_id) FROM payment_attempts p
            WHERE p.uid = m.uid AND p.ts BETWEEN m.ts - INTERVAL 24 HOURS AND m.ts
        ) AS payment_id
    FROM append_messages m
    WHERE status = 'appended'
)
SELECT message_id, l.uid, l.ts, form_id, valid AS form_valid, payment_id, status AS payment_status
FROM latest l
LEFT JOIN validate_passengers USING (form_id)
LEFT JOIN screen_payments USING (payment_id)
