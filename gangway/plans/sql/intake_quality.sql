WITH arrivals AS (
    SELECT 'page_requests' AS source, request_id::VARCHAR AS id, ts, received_at, client_id IS NOT NULL AS owned
    FROM page_requests
    UNION ALL SELECT 'auth_events', auth_id, ts, received_at, action <> 'sign_in' OR uid <> '' FROM auth_events
    UNION ALL SELECT 'passenger_forms', form_id, ts, received_at, uid <> '' FROM passenger_forms
    UNION ALL SELECT 'payment_attempts', payment_id, ts, received_at, uid <> '' FROM payment_attempts
    UNION ALL SELECT 'contact_messages', message_id, ts, received_at, uid <> '' FROM contact_messages
)
SELECT
    source,
    timezone('UTC', received_at)::DATE AS day,
    count(*) AS deliveries,
    count(DISTINCT id) AS records,
    count(*) FILTER (received_at > ts + INTERVAL 10 MINUTES) AS late,
    count(*) FILTER (received_at < ts - INTERVAL 10 MINUTES) AS early,
    count(*) FILTER (owned IS NOT TRUE) AS ownerless
FROM arrivals
GROUP BY source, day
