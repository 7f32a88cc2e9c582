-- uses: timely_forms, timely_requests
SELECT
    form_id, f.uid, f.ts,
    CASE
        WHEN NOT valid THEN 'invalid_form'
        WHEN complete IS NOT TRUE THEN 'incomplete_selection'
        WHEN a.uid IS NULL THEN 'unknown_account'
        ELSE 'booked'
    END AS status,
    email, destination, start_date, end_date, room_type, room_price
FROM timely_forms f
LEFT JOIN timely_requests r ON r.request_id = f.request_id AND r.ts BETWEEN f.ts - INTERVAL 2 HOURS AND f.ts
LEFT JOIN accounts a ON a.uid = f.uid
