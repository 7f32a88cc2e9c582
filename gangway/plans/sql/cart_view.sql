-- uses: nested_profiles
SELECT
    uid,
    destination,
    regexp_replace(regexp_replace(room_type, '%20', ' '), '%20', ' ') AS room,
    room_price AS price,
    start_date || ' to ' || end_date AS dates
FROM nested_profiles
WHERE room_type IS NOT NULL
