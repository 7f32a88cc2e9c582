-- uses: checkout_carts, screen_payments, booking_history
WITH carts AS (
    SELECT
        p.payment_id, p.uid, p.ts, booking, c.destination, replace(c.room_type, '%20', ' ') AS room,
        CASE WHEN regexp_full_match(c.start_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND c.start_date NOT LIKE '%/0000'
            THEN try_strptime(c.start_date, '%m/%d/%Y')::DATE END AS start_date,
        try_cast(regexp_extract(c.room_price, '^\$([0-9]{1,8}(\.[0-9]{1,2})?)$', 1) AS DECIMAL(10, 2)) AS price,
        h.paid OR row_number() OVER (PARTITION BY booking ORDER BY p.ts, p.payment_id) > 1 AS paid_before
    FROM screen_payments p
    LEFT JOIN checkout_carts c ON c.stage = 3 AND c.id = p.payment_id AND c.room_type IS NOT NULL
    LEFT JOIN booking_history h ON h.seq = if(booking.stage = 0, booking.id, NULL)
    WHERE p.status = 'accepted'
)
SELECT
    payment_id, uid, ts,
    CASE
        WHEN room IS NULL THEN 'no_cart' WHEN price IS NULL THEN 'unpriced' WHEN paid_before THEN 'duplicate'
        ELSE 'charged'
    END AS status,
    if(booking.stage = 2, booking.id, NULL) AS form_id, destination, start_date, room, price,
    if(status = 'charged', price, 0)::DECIMAL(10, 2) AS amount
FROM carts
