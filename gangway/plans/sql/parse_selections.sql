-- uses: parsed_requests
SELECT request_id, page, destination, start_date, end_date, room_type, room_price, complete
FROM parsed_requests
