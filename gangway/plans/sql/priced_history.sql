-- Every booking ever written, with its price as a number.
-- uses: booking_history
SELECT *, try_cast(regexp_extract(room_price, '^\$([0-9]{1,8}(\.[0-9]{1,2})?)$', 1) AS DECIMAL(10, 2)) AS price
FROM booking_history
