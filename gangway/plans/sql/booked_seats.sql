-- Each occupied passenger slot of each current booking.
-- uses: type_bookings
SELECT *
FROM (
    SELECT
        b.*, confirmation_number,
        unnest([1, 2]) AS slot,
        unnest([passenger_one, passenger_two]) AS p,
        unnest([p1_birth_date, p2_birth_date]) AS birth_date
    FROM type_bookings b
    JOIN nested_profiles USING (uid)
)
WHERE concat(p.first_name, p.last_name, p.dob, p.city, p.state, p.zip, p.email, p.phone_number) <> ''
