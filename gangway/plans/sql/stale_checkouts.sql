-- uses: nested_profiles
SELECT
    uid, booking_seq, destination, confirmation_number,
    CASE WHEN card_seq IS NULL THEN 'none' WHEN card_seq < booking_seq THEN 'stale' ELSE 'current' END AS card_state,
    CASE WHEN number_seq IS NULL THEN 'none' WHEN number_seq < booking_seq THEN 'stale' ELSE 'current' END
        AS confirmation_state
FROM (
    SELECT
        uid,
        max(seq) FILTER (patch.room_type IS NOT NULL) AS booking_seq,
        max(seq) FILTER (patch.card_info IS NOT NULL) AS card_seq,
        max(seq) FILTER (patch.confirmation_number IS NOT NULL) AS number_seq
    FROM live_writes
    WHERE live
    GROUP BY uid
)
JOIN nested_profiles USING (uid)
WHERE room_type IS NOT NULL
