-- uses: type_bookings, offer_grid
WITH offers AS (
    SELECT DISTINCT
        destination, s.day AS start_date, e.day AS end_date, room_type AS room, label, port, true AS offered,
        try_cast(regexp_extract(room_price, '^\$([0-9]{1,8}(\.[0-9]{1,2})?)$', 1) AS DECIMAL(10, 2)) AS list_price
    FROM offer_grid g
    JOIN readable_dates s ON s.text = g.start_date
    JOIN readable_dates e ON e.text = g.end_date
)
SELECT
    uid, destination, start_date, end_date, room, price, label, port, list_price,
    CASE
        WHEN offered IS NULL THEN 'unknown_offer'
        WHEN price IS DISTINCT FROM list_price THEN 'price_mismatch'
        ELSE 'ok'
    END AS status
FROM type_bookings
LEFT JOIN offers USING (destination, start_date, end_date, room)
