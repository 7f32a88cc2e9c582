-- uses: offer_grid, take_bookings
WITH viewed AS (
    SELECT
        destination, start_date, end_date, replace(room_type, '%20', ' ') AS room_type,
        count(*) AS views, count(DISTINCT client_id) AS viewers
    FROM parsed_requests
    WHERE page = 'passenger.html'
    GROUP BY ALL
), booked AS (
    SELECT destination, start_date, end_date, replace(room_type, '%20', ' ') AS room_type, count(*) AS bookings
    FROM take_bookings
    WHERE status = 'booked'
    GROUP BY ALL
)
SELECT
    destination, start_date, room_type,
    coalesce(views, 0) AS views,
    coalesce(viewers, 0) AS viewers,
    coalesce(bookings, 0) AS bookings,
    coalesce(bookings, 0) / viewed.views AS booking_rate
FROM offer_grid
LEFT JOIN viewed USING (destination, start_date, end_date, room_type)
LEFT JOIN booked USING (destination, start_date, end_date, room_type)
