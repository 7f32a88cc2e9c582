-- uses: live_writes
WITH supplied AS (
    SELECT seq, uid, ts, op, unnest(map_entries(MAP {
        'first_name': patch.first_name,
        'last_name': patch.last_name,
        'email': patch.email,
        'destination': patch.destination,
        'start_date': patch.start_date,
        'end_date': patch.end_date,
        'room_type': patch.room_type,
        'room_price': patch.room_price,
        'confirmation_number': patch.confirmation_number::VARCHAR
    })) AS entry
    FROM live_writes
)
SELECT
    seq, entry.key AS field, uid, ts,
    lag(entry.value) OVER (PARTITION BY uid, entry.key ORDER BY seq) AS old_value,
    entry.value AS new_value
FROM supplied
WHERE op = 'set' OR entry.value IS NOT NULL
QUALIFY old_value IS DISTINCT FROM new_value
