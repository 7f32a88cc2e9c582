SELECT
    message_id, m.uid, ts,
    if(a.uid IS NULL, 'unknown_sender', 'appended') AS status,
    email, message,
    if(a.uid IS NULL, NULL, sha256('contact:' || message_id)) AS contact_key
FROM contact_messages m
LEFT JOIN accounts a ON a.uid = m.uid
QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY received_at) = 1
