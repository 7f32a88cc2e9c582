-- uses: live_writes, stream_signups, stream_bookings, screen_payments, assign_confirmations
WITH created AS (
    SELECT * FROM stream_signups WHERE status = 'created'
), new_emails AS (
    SELECT uid, email AS new_email, received_at AS since FROM created
    QUALIFY row_number() OVER (PARTITION BY uid ORDER BY received_at, signup_id) = 1
), typed_in AS (
    SELECT DISTINCT form_id, received_at, coalesce(COLUMNS('^p[12]_.*'), '') AS '\0' FROM passenger_forms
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
    FROM stream_bookings
    JOIN typed_in USING (form_id)
    LEFT JOIN new_emails USING (uid)
    WHERE status = 'booked' OR (status = 'unknown_account' AND since <= received_at)
    UNION ALL BY NAME
    SELECT
        uid, ts, 3 AS stage, payment_id AS id,
        struct_pack(owner, brand, last4, expiration_month, expiration_year) AS card_info
    FROM screen_payments
    WHERE status = 'accepted'
    UNION ALL BY NAME
    SELECT uid, ts, 4 AS stage, request_id AS id, confirmation_number FROM assign_confirmations
), numbered AS (
    SELECT uid, stage, op, steps AS patch, row_number() OVER (ORDER BY ts NULLS FIRST, stage, id) AS seq
    FROM steps
    WHERE uid <> ''
), folded AS (
    SELECT
        uid,
        count(*) FILTER (stage > 0) AS new_writes,
        arg_max(patch.first_name, seq) FILTER (live) AS first_name,
        arg_max(patch.last_name, seq) FILTER (live) AS last_name,
        arg_max(patch.passenger_one, seq) FILTER (live) AS passenger_one,
        arg_max(patch.passenger_two, seq) FILTER (live) AS passenger_two,
        arg_max(patch.destination, seq) FILTER (live) AS destination,
        arg_max(patch.start_date, seq) FILTER (live) AS start_date,
        arg_max(patch.end_date, seq) FILTER (live) AS end_date,
        arg_max(patch.room_type, seq) FILTER (live) AS room_type,
        arg_max(patch.room_price, seq) FILTER (live) AS room_price,
        arg_max(patch.email, seq) FILTER (live) AS email,
        arg_max(patch.card_info, seq) FILTER (live) AS card_info,
        arg_max(patch.confirmation_number, seq) FILTER (live) AS confirmation_number
    FROM (SELECT *, seq >= coalesce(max(seq) FILTER (op = 'set') OVER (PARTITION BY uid), 0) AS live FROM numbered)
    GROUP BY uid
)
SELECT
    uid,
    first_name, last_name, email, destination, start_date, end_date, room_type, room_price,
    passenger_one.first_name AS p1_first_name, passenger_one.last_name AS p1_last_name,
    passenger_one.dob AS p1_dob, passenger_one.city AS p1_city, passenger_one.state AS p1_state,
    passenger_one.zip AS p1_zip, passenger_one.email AS p1_email,
    passenger_one.phone_number AS p1_phone_number, passenger_two.first_name AS p2_first_name,
    passenger_two.last_name AS p2_last_name, passenger_two.dob AS p2_dob,
    passenger_two.city AS p2_city, passenger_two.state AS p2_state, passenger_two.zip AS p2_zip,
    passenger_two.email AS p2_email, passenger_two.phone_number AS p2_phone_number,
    card_info.owner AS card_owner, card_info.brand AS card_brand, card_info.last4 AS card_last4,
    card_info.expiration_month AS card_expiration_month,
    card_info.expiration_year AS card_expiration_year, confirmation_number,
    confirmation_number IS NOT NULL AS has_confirmation, new_writes
FROM folded
