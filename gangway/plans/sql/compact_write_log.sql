-- uses: live_writes
SELECT seq, uid, ts, op, concat_ws(',',
    if(live AND seq = max(seq) FILTER (patch.card_info IS NOT NULL) OVER w, 'card_info', NULL),
    if(live AND seq = max(seq) FILTER (patch.confirmation_number IS NOT NULL) OVER w, 'confirmation_number', NULL),
    if(live AND seq = max(seq) FILTER (patch.destination IS NOT NULL) OVER w, 'destination', NULL),
    if(live AND seq = max(seq) FILTER (patch.email IS NOT NULL) OVER w, 'email', NULL),
    if(live AND seq = max(seq) FILTER (patch.end_date IS NOT NULL) OVER w, 'end_date', NULL),
    if(live AND seq = max(seq) FILTER (patch.first_name IS NOT NULL) OVER w, 'first_name', NULL),
    if(live AND seq = max(seq) FILTER (patch.last_name IS NOT NULL) OVER w, 'last_name', NULL),
    if(live AND seq = max(seq) FILTER (patch.passenger_one IS NOT NULL) OVER w, 'passenger_one', NULL),
    if(live AND seq = max(seq) FILTER (patch.passenger_two IS NOT NULL) OVER w, 'passenger_two', NULL),
    if(live AND seq = max(seq) FILTER (patch.room_price IS NOT NULL) OVER w, 'room_price', NULL),
    if(live AND seq = max(seq) FILTER (patch.room_type IS NOT NULL) OVER w, 'room_type', NULL),
    if(live AND seq = max(seq) FILTER (patch.start_date IS NOT NULL) OVER w, 'start_date', NULL)
) AS live_fields
FROM live_writes
WINDOW w AS (PARTITION BY uid)
QUALIFY live_fields <> '' OR seq = max(seq) OVER w OR (live AND op = 'set')
