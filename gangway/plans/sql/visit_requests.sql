-- Each request of a known browser, with its state and the number of its visit.
-- uses: parsed_requests
SELECT *, count(*) FILTER (starts) OVER (PARTITION BY client_id ORDER BY ts, request_id) AS visit
FROM (
    SELECT
        *,
        ts >= lag(ts) OVER (PARTITION BY client_id ORDER BY ts, request_id) + INTERVAL 30 MINUTES AS starts,
        if(page IN (
            'index.html', 'login.html', 'signup.html', 'contact.html', 'destination_departure.html',
            'dates.html', 'room.html', 'passenger.html', 'payment.html', 'confirmation.html'
        ), page, 'other') AS state
    FROM parsed_requests
    WHERE client_id IS NOT NULL
)
