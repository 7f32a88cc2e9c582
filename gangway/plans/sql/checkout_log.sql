-- uses: live_writes, register_accounts, take_bookings, screen_payments, assign_confirmations
-- The write log and the checkout's writes after it, in the order in which they take effect.
WITH created AS (
    SELECT DISTINCT r.*, ts FROM register_accounts r JOIN signups USING (signup_id) WHERE status = 'created'
), new_emails AS (
    SELECT uid, arg_min(email, signup_id) AS new_email FROM created GROUP BY uid
), steps AS (
    SELECT uid, 0 AS stage, seq AS id, op, patch.* FROM live_writes
    UNION ALL BY NAME
    SELECT uid, ts, 1 AS stage, signup_id AS id, 'set' AS op, first_name, last_name FROM created
    UNION ALL BY NAME
    SELECT
        uid, ts, 2 AS stage, form_id AS id, coalesce(email, new_email) AS email,
        destination, start_date, end_date, room_type, room_price,
        struct_pack(
            first_name := p1_first_name, last_name := p1_last_name, dob := p1_dob, city := p1_city,
            state := p1_state, zip := p1_zip, email := p1_email, phone_number := p1_phone_number
        ) AS passenger_one,
        struct_pack(
            first_name := p2_first_name, last_name := p2_last_name, dob := p2_dob, city := p2_city,
            state := p2_state, zip := p2_zip, email := p2_email, phone_number := p2_phone_number
        ) AS passenger_two
    FROM take_bookings
    LEFT JOIN new_emails USING (uid)
    WHERE status = 'booked' OR (status = 'unknown_account' AND new_email IS NOT NULL)
    UNION ALL BY NAME
    SELECT
        uid, ts, 3 AS stage, payment_id AS id,
        struct_pack(owner, brand, last4, expiration_month, expiration_year) AS card_info
    FROM screen_payments
    WHERE status = 'accepted'
    UNION ALL BY NAME
    SELECT uid, ts, 4 AS stage, request_id AS id, confirmation_number FROM assign_confirmations
)
SELECT uid, ts, stage, id, op, steps AS patch, row_number() OVER (ORDER BY ts NULLS FIRST, stage, id) AS seq
FROM steps
WHERE uid <> ''
