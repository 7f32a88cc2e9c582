-- A loaded document acts like a write that comes before the whole log.
-- uses: dumped_documents, live_writes
WITH steps AS (
    SELECT uid, seq, patch, live, 'log' AS origin FROM live_writes
    UNION ALL
    SELECT uid, -9223372036854775807, patch, uid NOT IN (SELECT uid FROM live_writes WHERE op = 'set'), 'base'
    FROM dumped_documents
    WHERE status = 'loaded'
), folded AS (
    SELECT
        uid,
        if(count(DISTINCT origin) = 2, 'both', min(origin)) AS origin,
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
    FROM steps
    GROUP BY uid
)
SELECT
    uid, origin,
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
    card_info.expiration_year AS card_expiration_year, confirmation_number
FROM folded
