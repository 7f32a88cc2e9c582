-- uses: type_bookings
SELECT
    (3 - grouping(destination) - grouping(start_date) - grouping(room))::INTEGER AS level,
    destination, start_date, room,
    count(*) AS bookings,
    sum(passengers)::BIGINT AS passengers,
    coalesce(sum(price), 0)::DECIMAL(20, 2) AS total_price,
    count(*) - count(price) AS unpriced
FROM type_bookings
GROUP BY ROLLUP (destination, start_date, room)
HAVING count(*) > 0
