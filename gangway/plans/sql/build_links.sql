-- uses: parsed_requests
SELECT
    request_id,
    list_count([destination, start_date, end_date, room_type, room_price])::INTEGER AS token_count,
    replace(CASE token_count
        WHEN 1 THEN 'dates.html?' || destination
        WHEN 3 THEN 'room.html?' || destination || '&' || start_date || '&' || end_date
        WHEN 5 THEN 'passenger.html?' || concat_ws('&', destination, start_date, end_date, room_type, room_price)
    END, ' ', '%20') AS link
FROM parsed_requests
WHERE page IN ('dates.html', 'room.html', 'passenger.html')
