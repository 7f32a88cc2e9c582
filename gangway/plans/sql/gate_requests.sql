-- uses: parsed_requests
WITH states AS (
    SELECT * FROM auth_events
    WHERE action IN ('sign_in', 'sign_out')
    QUALIFY row_number() OVER (PARTITION BY client_id, ts ORDER BY auth_id DESC) = 1
)
SELECT
    request_id, r.client_id, r.ts, page,
    action IS NOT DISTINCT FROM 'sign_in' AS signed_in,
    if(signed_in, s.uid, NULL) AS uid,
    if(NOT signed_in AND page IN (
        'index.html', 'destination_departure.html', 'dates.html', 'room.html', 'passenger.html', 'payment.html'
    ), 'redirected', 'allowed') AS decision
FROM parsed_requests r
ASOF LEFT JOIN states s ON r.client_id = s.client_id AND r.ts >= s.ts
