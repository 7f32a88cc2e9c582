-- Each request that picks a destination on the menu.
-- uses: parsed_requests
SELECT request_id, client_id, ts, received_at, destination
FROM parsed_requests
WHERE page = 'dates.html' AND destination IN (SELECT choice FROM menu_entries WHERE kind = 'destination')
