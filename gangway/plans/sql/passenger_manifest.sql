-- uses: booked_seats
SELECT
    uid, slot, destination, start_date, s.end_date, room, port, p.first_name, p.last_name, birth_date,
    CASE WHEN birth_date <= start_date THEN
        year(start_date) - year(birth_date) - (strftime(start_date, '%m%d') < strftime(birth_date, '%m%d'))::INTEGER
    END::INTEGER AS age,
    confirmation_number
FROM booked_seats s
LEFT JOIN menu_entries ON kind = 'destination' AND choice = destination
