-- uses: parsed_requests, room_price_history
SELECT
    request_id, client_id, ts,
    replace(room_type, '%20', ' ') AS room,
    try_cast(regexp_extract(room_price, '^\$([0-9]{1,8}(\.[0-9]{1,2})?)$', 1) AS DECIMAL(10, 2)) AS link_price,
    h.price AS shown_price,
    CASE
        WHEN link_price IS NULL THEN 'unreadable'
        WHEN shown_price IS NULL THEN 'no_shown_price'
        WHEN link_price < shown_price THEN 'under'
        WHEN link_price > shown_price THEN 'over'
        ELSE 'ok'
    END AS status
FROM parsed_requests
LEFT JOIN room_price_history h
    ON h.room = replace(room_type, '%20', ' ') AND valid_from <= ts AND ts < coalesce(valid_to, 'infinity')
WHERE page = 'passenger.html' AND complete
