-- uses: nested_profiles, screen_payments, append_messages
WITH logins AS (SELECT DISTINCT * FROM auth_events WHERE action = 'sign_in')
SELECT
    a.uid, a.email, destination, confirmation_number,
    (SELECT count(patch.room_type) FROM live_writes WHERE uid = a.uid) AS bookings,
    (SELECT count(*) FROM logins WHERE uid = a.uid) AS sign_ins,
    (SELECT count(DISTINCT client_id) FROM logins WHERE uid = a.uid) AS browsers,
    (SELECT max(ts) FROM logins WHERE uid = a.uid) AS last_sign_in,
    (SELECT count(DISTINCT form_id) FROM passenger_forms WHERE uid = a.uid) AS forms,
    (SELECT count(*) FROM screen_payments WHERE uid = a.uid AND status = 'accepted') AS accepted_payments,
    (SELECT count(*) FROM screen_payments WHERE uid = a.uid AND status <> 'accepted') AS failed_payments,
    (SELECT count(*) FROM append_messages WHERE uid = a.uid) AS messages
FROM accounts a
LEFT JOIN nested_profiles p ON p.uid = a.uid
