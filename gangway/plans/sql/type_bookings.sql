-- uses: nested_profiles, readable_dates
SELECT
    uid, destination, s.day AS start_date, e.day AS end_date, (e.day - s.day)::INTEGER AS nights,
    replace(room_type, '%20', ' ') AS room,
    split_part(room, ' ', 1) AS tier,
    try_cast(regexp_extract(room_price, '^\$([0-9]{1,8}(\.[0-9]{1,2})?)$', 1) AS DECIMAL(10, 2)) AS price,
    b1.day AS p1_birth_date,
    b2.day AS p2_birth_date,
    len(list_filter(
        [passenger_one, passenger_two],
        lambda p: concat(p.first_name, p.last_name, p.dob, p.city, p.state, p.zip, p.email, p.phone_number) <> ''
    ))::INTEGER AS passengers
FROM nested_profiles
LEFT JOIN readable_dates s ON s.text = nested_profiles.start_date
LEFT JOIN readable_dates e ON e.text = nested_profiles.end_date
LEFT JOIN readable_dates b1 ON b1.text = passenger_one.dob
LEFT JOIN readable_dates b2 ON b2.text = passenger_two.dob
WHERE room_type IS NOT NULL
