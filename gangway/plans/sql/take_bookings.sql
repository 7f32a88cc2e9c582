-- uses: parsed_requests, validate_passengers
SELECT DISTINCT
    form_id, f.uid, f.ts,
    CASE
        WHEN NOT valid THEN 'invalid_form'
        WHEN complete IS NOT TRUE THEN 'incomplete_selection'
        WHEN a.uid IS NULL THEN 'unknown_account'
        ELSE 'booked'
    END AS status,
    email, destination, start_date, end_date, room_type, room_price,
    coalesce(COLUMNS('^p[12]_.*'), '') AS '\0'
FROM passenger_forms f
JOIN validate_passengers USING (form_id)
LEFT JOIN parsed_requests USING (request_id)
LEFT JOIN accounts a ON a.uid = f.uid
