-- The current profile of each uid, with passengers and card as structs.
-- uses: live_writes
SELECT
    uid,
    max(seq) AS last_seq,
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
FROM live_writes
GROUP BY uid
